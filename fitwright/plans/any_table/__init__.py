"""Jobs that run the workflows on any CSV or Parquet table. CSV schemas are inferred."""
