"""Batch jobs, grouped by domain.

Each job is a function ``(spark, data_dir) -> DataFrame``. Jobs that maintain stored tables also
take ``out_dir``: pass the same directory again to rerun or resume them. If it is omitted, they
write to a new directory under ``spark.checkpoint.dir``.
"""
