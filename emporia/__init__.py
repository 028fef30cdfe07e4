"""emporia: a retail data warehouse built as composable PySpark DataFrame jobs.

The package loads changed source rows incrementally into date-partitioned ODS tables,
merges them into audited dimension snapshots, computes sales metrics (monthly regional
rankings, top products, exact medians) and turns purchase history into one-hot features
and SVD-based product recommendations.

Layout:
    sources/    declared schemas, table readers, writers and the partitioned upsert
    functions/  column expressions (dates, stable keys, vector math)
    operators/  reusable DataFrame transforms (snapshots, windows, medians, dense ids)
    plans/      the warehouse jobs, each a function of DataFrames or of an export folder
    streaming/  Structured Streaming versions of the current-state and summary jobs
"""

__version__ = "0.1.0"
