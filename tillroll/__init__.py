"""tillroll: retail invoice and clickstream analytics on Apache Spark.

The package turns raw invoice extracts into clean, typed invoice lines,
aggregates revenue, orders and lines per country and day (in batch or
incrementally as files land), publishes the results as Parquet datasets and
catalog tables, and serves dashboard reports (filters, KPIs, rankings,
trends, data-quality checks) and clickstream session metrics.

Every operator is a plain function over Spark DataFrames built from the
public DataFrame and SQL APIs, so Catalyst plans, prunes and pushes down
the whole chain; nothing is collected to the driver.
"""

__version__ = "0.1.0"
