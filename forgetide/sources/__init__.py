"""Sources and sinks: landed API pages, message logs, Parquet tables and JDBC tables."""
