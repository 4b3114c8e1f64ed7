"""End-to-end jobs over a folder of stored tables.

Every job takes ``(spark, tables)``: ``tables`` is a folder holding one
Parquet table per name (``contact_log``, ``features_train``,
``features_test``, ``new_clients``). Jobs return lazy DataFrames; nothing is
collected unless a scalar parameter (a count, a bin edge) is needed.
"""
