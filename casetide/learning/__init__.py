"""Machine learning jobs: case classification, topic clustering, forecasts and rule suggestions."""
