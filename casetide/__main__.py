"""Entry point for ``python -m casetide`` and spark-submit."""

from casetide.cli import main

if __name__ == "__main__":
    main()
