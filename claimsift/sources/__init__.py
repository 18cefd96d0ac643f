"""Read inputs and write results on any Hadoop-compatible file system."""
