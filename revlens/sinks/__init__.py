"""Writers: Parquet tables, catalog registration, JSON lines and report files."""
