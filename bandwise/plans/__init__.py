"""Composite jobs over the project tables; each job takes ``(spark, base_dir)``."""
