"""Tables maintained incrementally with Structured Streaming.

Trades can arrive weeks late and must still be included, so no job here uses a watermark. State for
low-cardinality keys (symbols, hours) is held in Spark's state store. Where key cardinality grows with the
trades, the output table serves as the state: each micro-batch is reduced and merged into the affected partitions.

Each job is a class with ``start`` and ``read``. Restarting it on the same path resumes from its checkpoint.
"""
