"""sluice: incremental, audited loading of fact tables into a warehouse target on Spark.

A load reads a fact table (houses) and a dimension (persons), drops incomplete
rows, adds the owner's name, keeps only the rows whose key the target does not
hold yet, appends them in the target's types and records the run's counts in an
audit table. Around that core the package offers constraint checks, dedupe and
compaction jobs, reports on the target's health, backfills in chunks, a
Structured Streaming variant and a repeatable synthetic data generator.

Layout:

- ``sluice.sources``   reading and writing tables (Parquet, JDBC), schema checks
- ``sluice.functions`` column expressions shared by the operators
- ``sluice.operators`` ``DataFrame -> DataFrame`` building blocks
- ``sluice.plans``     jobs over a folder of tables, composed from operators
- ``sluice.streaming`` the streaming load
- ``sluice.synth``     synthetic table generators
"""

__version__ = "0.1.0"
