"""Runnable jobs: each takes a Spark session and a data root and returns a DataFrame.

A data root is a folder of Parquet tables (``order_feed``, ``diners``,
``restaurants``, ``food_orders``).  Where a job's answer can also be stated
in SQL, the SQL sits beside it as a constant, written for any engine that
sees the tables as views under their own names.
"""
