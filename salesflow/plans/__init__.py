"""Jobs that write tables: the weekly pipeline, its individual steps, and table maintenance.

Each job takes its tables as arguments and has a companion ``(spark, data_dir)`` entry point that
runs it on a data directory, using scratch tables, and returns the written output.
"""
