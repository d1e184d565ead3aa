"""Storage layer: immutable folders written by Spark and published atomically."""
