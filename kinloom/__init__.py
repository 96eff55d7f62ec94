"""Customer profiles on Spark: ingestion, validation, identity resolution, serving and analytics."""
