"""fundlake: Spark-native pipelines for investment-fund and macroeconomic data.

Raw daily fund reports, fund-registry snapshots and central-bank series are
landed as text, cleaned into bronze tables with idempotent merges, refined
into silver and gold tables (rates, inflation, FX, fund returns, net flows,
benchmarks) and served as dashboard reports and data-quality checks.

Every operator is a function from DataFrames to a DataFrame, so Catalyst
plans each job as one query; the sinks under :mod:`fundlake.sinks` persist
results.
"""

__version__ = "0.1.0"
