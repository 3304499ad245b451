"""Structured Streaming jobs: landing ingest, hourly traffic and going-dark alerts.

Each job reads a file stream, checkpoints its progress, and writes every
micro-batch through ``foreachBatch`` into a folder keyed by the batch id.
A batch replayed after a stop overwrites its own folder, so the stored
result holds each input exactly once whatever the batch boundaries.
"""
