"""Jobs: each binds a plan to the source tables under one directory.

Every job is a function ``job(spark, source_dir) -> DataFrame``.  Jobs that
publish tables or reports write under the shared folder named by
``spark.checkpoint.dir`` and return what they wrote, read back.
"""
