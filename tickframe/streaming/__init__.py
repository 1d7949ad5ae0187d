"""Structured Streaming jobs.

Each job reads new files from an input folder with Spark's file source
(progress is kept in the query's checkpoint, so a restarted job resumes
where it stopped) and hands every micro-batch to ``foreachBatch``. A batch's
output goes to its own ``batch_id=N`` folder and is skipped when that folder
was already committed, so a batch replayed after a failure is written once.
Tables that are updated in place are stored as an upsert log (one row per
key and batch) and read back as the latest row per key.
"""
