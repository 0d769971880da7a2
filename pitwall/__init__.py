"""pitwall: motorsport telemetry analytics on Apache Spark.

Turns raw race-car sensor readings and lap timing into driving features, lap
and sector trends, expert rankings and training datasets; fits and applies
models for expert driving actions, speed forecasts, anomalies, fatigue and pit
strategy; and produces the same advice from live streams as from stored tables.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and plans shuffles. Python runs only inside Arrow-batched model scoring,
distributed model fitting and streaming state.
"""

__version__ = "0.1.0"
