"""tallyframe: data-quality, repair and analytics jobs expressed as Spark DataFrame plans.

Every public job takes a SparkSession plus input paths and returns a DataFrame, so Catalyst
plans the whole job and the same code runs on a laptop or a large cluster.

Layout:
    functions   Column helpers (text clean-up, coercion, rounding, dates).
    operators   Reusable DataFrame -> DataFrame operators (profiling, cleaning, joins,
                aggregates, statistics, sampling, encoding).
    sources     Readers and writers (Parquet tables, CSV, access logs, stored HTML and JSON).
    plans       End-to-end jobs for each data domain, built from the operators.
    streaming   Structured Streaming versions of the hourly traffic jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
