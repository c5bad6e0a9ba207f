"""Streaming jobs.

Gauge data can arrive weeks late and backfills years late. None of it may be dropped, so watermarks
cannot bound these jobs' state, which is kept in stored tables rather than on the executors.
Each micro-batch is reduced to one row per key and written as one part of a table whose merge
function is independent of arrival order. Replaying a batch after a restart is idempotent: either
its part is already committed, or the same values are upserted again.

Every job takes a ``MicroBatchConfig``. By default it processes the available files, stops, and
returns its table. Restarting with the same ``output_dir`` resumes with the files added since.
"""
