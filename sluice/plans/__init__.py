"""Jobs over a folder of ``<name>.parquet`` tables, each a function of ``(spark, folder)``."""
