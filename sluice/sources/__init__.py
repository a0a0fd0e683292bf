"""Reading and writing tables: declared-schema Parquet reads, appends by name, sorted writes, JDBC."""
