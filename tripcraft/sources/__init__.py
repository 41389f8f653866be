"""Reading and writing trip tables: delivered CSV files, Parquet, raw CSV lines."""
