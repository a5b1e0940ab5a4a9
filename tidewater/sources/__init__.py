"""Sources: Parquet tables, text files and streams, message topics, generators."""
