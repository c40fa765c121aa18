"""Input table readers and result writers for any Spark-supported file system."""
