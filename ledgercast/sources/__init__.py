"""Read inputs and publish tables on any file system that Spark supports."""
