"""Structured Streaming jobs: staging, monthly active counts and the group history.

Each job reads a folder of arriving Parquet files as a stream, keeps its
progress in a checkpoint folder, and can be stopped and restarted at any point:
file sinks commit through their own metadata log, and ``foreachBatch`` sinks
write per-batch outputs that a replayed batch overwrites, so no row is lost or
counted twice.
"""
