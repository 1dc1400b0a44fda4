"""File access, scratch data and published tables on any Spark-supported file system."""
