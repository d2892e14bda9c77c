"""End-to-end queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of Parquet tables (``trips``, ``trip_csv_lines``,
``pickup_messages``, ``grid_spec``).  Queries that write (CSV folders,
partitioned tables, stream sinks, models) do so under the session's
checkpoint folder and return what they read back.
"""
