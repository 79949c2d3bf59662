"""ladle: order and restaurant batch analytics on Spark.

The package loads typed order and restaurant tables (from CSV records, files,
JDBC databases or Parquet), checks them against the source table constraints,
lands them as partitioned warehouse tables, enriches them (decimal rounding,
cooking-time bins, NULL filling), joins restaurants to orders and publishes
reports, exports and row-count audits.  Every operator is a function over
DataFrames built from Spark's own functions, so Catalyst plans and Tungsten
runs all of the work on the cluster.
"""

__version__ = "0.1.0"
