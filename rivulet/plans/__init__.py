"""Whole jobs over a folder of tables. Every function takes ``(spark, root)``, where ``root`` holds
the tables as ``<name>.parquet``, and returns a DataFrame; nothing is collected."""
