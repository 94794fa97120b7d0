"""Structured Streaming jobs.

Each job has two entry points. A builder such as ``maintain_bars(ticks, folder)`` takes any
streaming DataFrame and returns an unstarted ``StreamingJob``. A ``stream_*`` function takes a
session and a data directory, runs that job on all available input and returns its output table.
Given a trigger interval (``every``), it keeps running instead.

Arbitrarily late data is accepted, so no watermark can bound the size of the state store. Jobs keep
their state in time-partitioned output tables instead, and each micro-batch reads only the
partitions its rows map to. Spark's state store holds only small per-symbol state: running
statistics and the clocks used to close bars.
"""
