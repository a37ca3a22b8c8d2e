"""Query plans that compose the operators for each feed.

Functions taking ``(spark, data_dir)`` read their tables from that directory and return a DataFrame. The others take
DataFrames and are shared with the batch and streaming jobs. Each ``*_sql`` module is the SQL equivalent of the
corresponding PySpark module.
"""
