"""Batch jobs.

Each job entry point takes ``(spark, data_dir)``, reads the snapshot in that directory and returns its result.
Jobs that write tables also take ``target``, which defaults to a new directory under ``spark.checkpoint.dir``.
The underlying transformations take DataFrames, so they work with any warehouse.
"""
