"""Table I/O: declared schemas, Parquet directories, versioned stores and JDBC databases."""
