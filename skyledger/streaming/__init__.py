"""Structured Streaming jobs that keep warehouse tables up to date.

Late readings are never dropped, so no job sets a watermark. State that would grow unbounded as a result is kept
in the target table, partitioned by day, rather than in Spark's state store. Each micro-batch reads and rewrites
only the affected partitions.
"""
