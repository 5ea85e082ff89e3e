"""Streaming jobs that incrementally update tables as follows and log rows arrive.

Late data is never dropped, so there are no watermarks and all state is kept on disk, either in
RocksDB or in persisted tables. Results are independent of arrival order, batch boundaries and
restarts.
"""
