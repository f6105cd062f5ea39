"""Structured Streaming jobs: incremental loads and load monitoring.

Each job reads its input as a file stream, keeps progress in a checkpoint
folder and writes idempotently per micro-batch, so a stop and restart at
any point neither loses nor repeats work.
"""
