"""Data sources and sinks: CSV files, directories of Parquet tables, and the warehouse."""
