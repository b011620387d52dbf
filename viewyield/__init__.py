"""Revenue-per-view analytics for a product marketplace, built on Spark.

The package cleans a web access log and two paid-click logs, attributes click
revenue to product-page views, measures revenue per view of every product
across user buckets or days, scores how precise each estimate is, and builds
the audit, category, calibration and parameter-comparison tables around it.

Every job is a plain ``DataFrame -> DataFrame`` function; the modules are:

* ``sources``    declared schemas, day-bounded scans, CSV export and import
* ``functions``  column expressions (cleaning rules, buckets, Student-t tail)
* ``operators``  the analysis steps, grouped by topic
* ``plans``      ready-to-run jobs taking ``(spark, data_dir)``
* ``streaming``  incremental versions of the log jobs (Structured Streaming)
* ``session``    recommended settings, partition sizing, the shared folder
* ``cli``        ``python -m viewyield JOB DATA_DIR OUT_DIR`` runs one job
"""

__version__ = "0.1.0"
