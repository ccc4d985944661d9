"""Log data sources: the raw text archive, delivered files and Parquet datasets."""
