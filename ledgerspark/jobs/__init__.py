"""Runnable jobs: each reads the input tables under a root folder and returns a DataFrame.

Every job takes ``(spark, root)`` where ``root`` holds one ``<table>.parquet``
per input table, plus keyword parameters with the standard run's defaults.
"""
