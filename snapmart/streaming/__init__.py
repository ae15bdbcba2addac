"""Streaming jobs that incrementally update tables from export files and employee changes.

Each takes ``(spark, source)`` like a batch job, processes all available data, and returns its
output table. Rerunning with the same ``warehouse`` resumes from the checkpoint. Set ``every`` to a
trigger interval, such as "1 minute", to keep the stream running instead.
"""
