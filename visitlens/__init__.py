"""Foot-traffic and survey analytics for a mobile panel, built on Apache Spark.

Each analysis is available as a DataFrame transformation and as a *job*: a function that takes
``(spark, data_dir)``, reads the input tables from that directory and applies the default
parameters. :mod:`visitlens.catalog` lists the jobs.
"""

__version__ = "0.1.0"
