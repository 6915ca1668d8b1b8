"""Training-data preparation on Spark: clean, deduplicate, mix, shard and encode text corpora."""
