"""Structured Streaming jobs over the three event topics.

Each ``start_*`` function adds a checkpointed query to a :class:`clickmill.streaming.job.StreamJob`.
The ``run_*`` functions take ``(spark, data_dir)``, replay archived topics through the same queries
and return their output.
"""
