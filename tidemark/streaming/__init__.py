"""Structured Streaming jobs over arriving archives.

All jobs read a file stream (new files in a folder), keep their progress in a checkpoint
folder on shared storage, and make their sink writes idempotent per micro-batch, so a
restart from the checkpoint (which may replay the last unfinished batch) counts or lands
every line exactly once.
"""
