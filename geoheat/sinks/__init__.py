"""Writers: delimited text, JSON Lines and Parquet result tables."""
