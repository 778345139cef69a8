"""Jobs: each reads the shop's tables from a folder and returns a DataFrame.

A job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet table
per name (``shop_events.parquet`` and so on). Jobs that keep tables write them
to the session catalog. Where SQL can state a job's result, a DuckDB query over
the same tables sits beside it as a constant, and the tests compare the two.
"""
