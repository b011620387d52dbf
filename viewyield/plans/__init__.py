"""Ready-to-run jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs that must
persist results write below ``spark.checkpoint.dir`` unless given ``out_dir``.
"""
