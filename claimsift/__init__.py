"""Detect suspicious health insurance claims with Spark, from CSV ingestion to review lists."""

__version__ = "0.1.0"
