"""Reading the signal tables and writing results: Parquet and JSON-lines
tables, dated history partitions, replaceable snapshots, keyed upserts and
relational (JDBC) stores."""
