"""Models trained and applied with Spark ML."""
