"""Data quality checks and profiling to detect issues before placeholder values mask them."""
