"""Batch jobs. Each takes a SparkSession and the input data directory and returns its result.

Jobs that publish tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. For jobs that can be expressed in SQL, the equivalent query is in ``sql/``.
"""
