"""Jobs: each reads the tables it needs from a folder of Parquet tables and
returns its result DataFrame. Reference SQL for DuckDB sits beside each job as a
``*_SQL`` constant over views named like the tables."""
