"""Sources and sinks: Parquet tables, exchange files, SQL databases and web services."""
