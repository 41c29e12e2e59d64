"""Reading and writing tables: Parquet, CSV and landed JSON feeds."""
