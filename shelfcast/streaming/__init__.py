"""Structured Streaming jobs that incrementally update tables as sales, exports and stock counts arrive.

Store data can arrive weeks late and late rows must not be dropped, so no watermark could ever evict
state from Spark's state store. The jobs keep their state in their output tables instead, partitioned by
week: a micro-batch reads only the affected weeks and writes only the changed rows, and executors hold
no state between batches. Only ``silence``, whose state is small and needs timers, uses the state store.
"""
