"""I/O for Parquet tables, CSV files, SQL databases and the job result store."""
