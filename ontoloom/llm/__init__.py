"""Training-data preparation for language models: document filtering,
de-duplication, mixing, sharding and writing, each a Spark operator."""
