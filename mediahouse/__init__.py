"""Warehouse jobs for a photo and video library on Spark.

``sources``    declared table schemas, readers, the commit-based publish layer, JDBC
``functions``  column expressions (paths, EXIF tags, reply decoding) and join/ranking helpers
``operators``  DataFrame-to-DataFrame steps: crawl, sync, metadata, captions, reports, audits
``plans``      the jobs, each a function of ``(spark, folder, ...)``
``streaming``  the same work as Structured Streaming jobs
"""

__version__ = "0.1.0"
