"""Exact, read-only reports, one module per subject.

Each module defines its transformations, which take and return DataFrames, followed by its jobs,
which take ``(spark, data_dir)``. The ``sql`` folder has an equivalent DuckDB query for each job.
"""
