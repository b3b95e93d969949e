"""feedwatch: Spark jobs that judge whether real-time transit feeds can be trusted.

Polls of two feeds (rail positions as XML, GTFS-Realtime trip updates as
protobuf) land as files.  feedwatch decodes them into tables, keeps a ledger
of every poll, runs per-poll data-quality checks and serves the monitoring
and dashboard reports over the stored history.
"""

__version__ = "0.1.0"
