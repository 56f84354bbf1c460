"""Job entry points that compute a result from a Spark session and the input tables.

Each job takes ``(spark, inputs, settings)``, where ``inputs`` is a directory of Parquet tables or
an ``Inputs`` instance. Jobs that write output also take ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``. The ``sql`` directory contains plain SQL reference
implementations of many jobs, which the tests use to verify the results.
"""
