"""Batch jobs that build and maintain the feature tables.

Each job takes a Spark session and the input directory. Jobs that write output also take a
``store_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
