"""Where data comes from and goes: Parquet scans, JDBC reads, the shared workspace."""
