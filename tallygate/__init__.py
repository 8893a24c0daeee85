"""A Spark data quality gate that validates and reconciles orders and payments."""

__version__ = "0.1.0"
