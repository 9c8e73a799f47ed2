"""Analytic and replication jobs.

Each job is a pure function of DataFrames and a reporting date that returns one
DataFrame; ``*_query(spark, root)`` wrappers read the feeds under ``root`` and
run the job for the default reporting date.
"""
