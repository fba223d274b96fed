"""Named jobs over a folder of source tables: each takes ``(spark, base_dir)``."""
