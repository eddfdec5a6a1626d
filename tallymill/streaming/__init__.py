"""Structured Streaming jobs that read from watched directories.

A ``*_job`` function takes the input and output directories and returns a
:class:`~tallymill.streaming.job.StreamJob`. A ``stream_*`` function takes ``(spark, data_dir)``,
replays a stored table through such a job and returns the job's final result.
"""
