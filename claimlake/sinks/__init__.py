"""Writers: layered Parquet tables and JDBC reloads."""
