"""Models fitted to the observations using Spark aggregations and Spark ML."""
