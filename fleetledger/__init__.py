"""Fleet accounting on Spark: vehicle feed loads, purchase invoice extracts and their reports."""

__version__ = "0.1.0"
