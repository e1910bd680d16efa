"""Predefined queries. Each takes a Spark session and a directory of input tables, and returns a DataFrame.

Queries that write data use a new directory under ``spark.checkpoint.dir`` and never modify their inputs.
To run against your own landing zone and warehouse, use :mod:`tickertone.plans` or the command line.
"""
