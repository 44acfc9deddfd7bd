"""Structured Streaming jobs that incrementally update warehouse tables.

Trips and readings arrive weeks late and none may be dropped, so no event-time watermark could ever
evict rows from Spark's state store. State is therefore stored in date-partitioned tables, and a
micro-batch reads only the partitions it has rows for. State that only grows is append-only. Spark
may replay the last micro-batch after a restart, so every job here is idempotent.

Each job returns an unstarted ``DataStreamWriter``. Choose a trigger and start it, or pass it to
:func:`spokehouse.streaming.sinks.process_available_input`.
"""
