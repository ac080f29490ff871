"""Jobs: each takes ``(spark, tables_dir)`` or DataFrames plus a warehouse and runs end to end."""
