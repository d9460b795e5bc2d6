"""Batch jobs that apply operators to the property, restaurant, census and vehicle tables.

Each job takes a SparkSession and the Parquet input directory, and returns its main result. Jobs
that also write tables or models take an `output_dir` (see `sources.store.Store`).
"""
