"""Hourly temperature ingestion and warehouse jobs on Spark."""
