"""Price models. Spark aggregates the data, and only small summary statistics are used locally."""
