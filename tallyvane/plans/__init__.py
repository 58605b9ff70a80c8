"""Batch jobs, one module per subject. Each job takes ``(spark, input_dir, ...)``."""
