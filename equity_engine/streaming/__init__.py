"""Long-running Structured Streaming jobs.

Each job takes a streaming DataFrame and returns a ``DataStreamWriter``, to which the caller adds a
checkpoint location and a trigger. Every write is tagged with its micro-batch, so replaying a batch
after a failure is idempotent.

No job uses a watermark, because late data must always be processed. In ``serving`` and ``monitoring``,
the checkpoint holds the deduplication state, so retain it for as long as their tables. The state
contains only keys but grows without bound, so use the RocksDB state store on a cluster.
"""
