"""Storage backends with a common table interface: Parquet directories, catalog tables and relational databases."""
