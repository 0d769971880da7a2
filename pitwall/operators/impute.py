"""Gap filling within a series, then table-wide median filling.

The forward fill is a running ``last(x, ignorenulls)`` in ``(ts, seq)``
order. Only rows before the first value of a series are left without one, so
the backward fill is that first value, which is found once for each series.
All columns share one window operator and one sort, in the order of the
rolling features, so a task holds its rows once, however many columns are filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.stats import exact_medians
from pitwall.schemas import SERIES_KEYS, SERIES_ORDER


def gap_fill(df: DataFrame, columns: list[str], keys=SERIES_KEYS, order=SERIES_ORDER) -> DataFrame:
    """Each null takes the last earlier non-null value of its series, else the first later one."""
    series = Window.partitionBy(*keys).orderBy(*order)
    so_far = series.rowsBetween(Window.unboundedPreceding, 0)
    whole = series.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumns({c: F.coalesce(F.last(c, True).over(so_far), F.first(c, True).over(whole))
                           for c in columns})


def median_fill_values(df: DataFrame, columns: list[str]) -> dict[str, float]:
    """Exact median of each column over ``df``; 0.0 for a column with no values."""
    medians = exact_medians(df, columns)
    return {c: (0.0 if m is None else float(m)) for c, m in medians.items()}


def fill_with(df: DataFrame, values: dict[str, float]) -> DataFrame:
    """Replace nulls of each column with its given value."""
    for c, v in values.items():
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(float(v))))
    return df


def persist_for_passes(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder so several passes over it do not recompute it."""
    from pitwall.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
