"""Writers for CSV text files and Parquet tables."""
