"""Incremental loads and streaming aggregates over landed files.

Sources are file streams (Parquet files landing in a folder); progress is
kept in Structured Streaming checkpoints under the shared checkpoint folder,
so a stopped run resumes where it left off.  Each micro-batch writes its own
partition, and a batch that runs again replaces it.
"""
