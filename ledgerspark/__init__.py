"""ledgerspark: finance and operations analytics as Spark DataFrame jobs.

Receivables aging and its reconciliation, purchase-order coverage, account
hierarchy checks, plant reading reports and bulk file ingest, each written as
functions from DataFrames to DataFrames so that Catalyst plans them and the
work scales out with the cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
