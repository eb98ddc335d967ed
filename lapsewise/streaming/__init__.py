"""Streaming queries that keep warehouse tables up to date.

Feed records can arrive arbitrarily late, so a watermark would drop records, and without one
Spark's state store would grow unbounded. Streaming state is therefore stored in partitioned
tables, and each micro-batch reads only the affected partitions.
"""
