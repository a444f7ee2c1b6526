"""Sources and sinks: Parquet tables, delimited text, JDBC, and the feed extracts."""
