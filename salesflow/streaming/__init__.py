"""Structured Streaming jobs over directories of incoming Parquet files.

Each job processes the available files and then stops. When restarted with the same checkpoint, it
processes only the new files. No job uses a watermark, because late sales must always be counted and
duplicate keys must be detected regardless of age.
"""
