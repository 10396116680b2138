"""Data I/O: declared schemas, Parquet directories, JDBC, text feeds and stored tables."""
