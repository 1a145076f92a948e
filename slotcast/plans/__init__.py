"""Jobs that read input tables, apply operators and write output tables.

A job is a function ``(spark, data_dir, settings)`` that handles its own I/O and returns its
result. Functions named ``store_*`` are stages shared by jobs and the daily runs.
"""
