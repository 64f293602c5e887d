"""Fare price prediction on Spark: medallion tables, encoding, regression, streaming, monitoring."""
