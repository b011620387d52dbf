"""Incremental versions of the log jobs on Structured Streaming.

Each job reads its logs as file streams, keeps running aggregates in the
state store and writes every micro-batch's updated rows to a keyed table.
The checkpoint makes restarts exact: a batch replayed after a stop rewrites
its own folder, so nothing is lost or counted twice.
"""
