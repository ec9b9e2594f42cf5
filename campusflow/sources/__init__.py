"""Reading and writing feed data: CSV line splitting, the landing area of
compressed CSV files, and Parquet tables."""
