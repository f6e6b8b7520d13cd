"""Named jobs over a folder of claim tables; each takes ``(spark, base_dir)``."""
