"""Build n-gram next-word suggestion models from text corpora with Spark, and serve lookups."""
