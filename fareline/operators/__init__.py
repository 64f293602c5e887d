"""Source-agnostic DataFrame operators that scale to large and skewed datasets."""
