"""Batch jobs.

Every public function in these modules takes ``(spark, data_dir)`` and keyword options, returns a
DataFrame and can be run from the command line. Jobs that write output accept ``output_dir``;
if it is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""
