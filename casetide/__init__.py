"""Incremental reporting on a register of building cases, built on PySpark."""
