"""Sources and sinks: raw Parquet tables, delivered text files and the warehouse."""
