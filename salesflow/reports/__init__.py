"""Read-only reports on deliveries, stored sales and snapshots.

Each report is a DataFrame transformation, paired with a ``(spark, data_dir)`` entry point that runs
it on a data directory.
"""
