"""Operators that prepare text, web pages and vectors as training data.

Each module holds one operator: a general function over DataFrames, and a thin
job of ``(spark, sf_dir)`` that applies it to a whole table. Tables are read
from ``<sf_dir>/<name>.parquet``; intermediate results that are read more than
once go to the folder named in ``spark.checkpoint.dir``.
"""
