"""Tillhouse: a retail data warehouse on PySpark, from CSV ingestion to revenue and churn marts."""

__version__ = "1.0.0"
