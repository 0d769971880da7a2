"""Exact order statistics and global row numbering without a single-task sort.

``percentile`` and an unpartitioned ``row_number`` both funnel a whole column
through one task. Here an exact k-th smallest value is found by narrowing a
value bracket with ``percentile_approx`` (a mergeable sketch with map-side
partial aggregation) and exact conditional counts, until the bracket holds
few enough values to read; each pass is one distributed aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import checkpoint_root

# Values a bracket may hold before they are read in sorted order: a fixed bound.
READ_LIMIT = 50_000
ACCURACY = 10_000


def _in_bracket(col: str, lo, hi):
    c = F.col(col)
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def kth_smallest(df: DataFrame, targets: dict[str, list[int]]) -> dict[str, dict[int, float]]:
    """Exact k-th smallest non-null value (1-based k) of several columns.

    ``targets`` maps a column to the ranks wanted; the ranks of a column
    should lie close together (a median needs two neighbours).
    """
    state = {c: {"lo": None, "hi": None, "below": 0, "ranks": sorted(ks), "margin": 4.0 / ACCURACY}
             for c, ks in targets.items() if ks}
    result: dict[str, dict[int, float]] = {c: {} for c in targets}
    while state:
        # One pass: count each column's bracket.
        counts = df.agg(*[F.count_if(_in_bracket(c, s["lo"], s["hi"])).alias(c)
                          for c, s in state.items()]).first().asDict()
        small = [c for c in state if counts[c] <= READ_LIMIT]
        for c in small:
            s = state.pop(c)
            values = [r[0] for r in df.where(_in_bracket(c, s["lo"], s["hi"]))
                      .select(F.col(c)).orderBy(F.col(c)).collect()]
            for k in s["ranks"]:
                result[c][k] = values[k - s["below"] - 1]
        if not state:
            break
        # Approximate quantiles just around the wanted ranks, inside each bracket.
        aggs = []
        for c, s in state.items():
            n = counts[c]
            lo_r, hi_r = s["ranks"][0] - s["below"], s["ranks"][-1] - s["below"]
            margin = s["margin"]
            p_lo = max(0.0, lo_r / n - margin)
            p_hi = min(1.0, hi_r / n + margin)
            x = F.when(_in_bracket(c, s["lo"], s["hi"]), F.col(c))
            aggs.append(F.percentile_approx(x, [p_lo, p_hi], ACCURACY).alias(c))
        bounds = df.agg(*aggs).first().asDict()
        # Exact counts below and within the proposed brackets.
        checks = []
        for c, s in state.items():
            a, b = bounds[c]
            within = _in_bracket(c, s["lo"], s["hi"])
            checks.append(F.count_if(within & (F.col(c) < F.lit(a))).alias(f"{c}__below"))
            checks.append(F.count_if(within & (F.col(c) <= F.lit(b))).alias(f"{c}__upto"))
        got = df.agg(*checks).first().asDict()
        for c, s in list(state.items()):
            a, b = bounds[c]
            below = s["below"] + got[f"{c}__below"]
            upto = s["below"] + got[f"{c}__upto"]
            if below < s["ranks"][0] and s["ranks"][-1] <= upto:
                if a == b:
                    state.pop(c)
                    for k in s["ranks"]:
                        result[c][k] = a
                    continue
                if (a, b) == (s["lo"], s["hi"]):
                    # two heavy values at the ends hold the bracket open: decide by their counts
                    low = df.where(_in_bracket(c, a, a)).count()
                    high = df.where(_in_bracket(c, b, b)).count()
                    inner = [k for k in s["ranks"] if below + low < k <= upto - high]
                    for k in s["ranks"]:
                        if k not in inner:
                            result[c][k] = a if k <= below + low else b
                    if not inner:
                        state.pop(c)
                        continue
                    s["ranks"], s["below"] = inner, below + low
                    inside = df.where((F.col(c) > F.lit(a)) & (F.col(c) < F.lit(b)))
                    a, b = inside.agg(F.min(c), F.max(c)).first()
                    s["lo"], s["hi"] = a, b
                    continue
                s["lo"], s["hi"], s["below"] = a, b, below
            else:
                # The sketch missed the ranks: keep the bracket, widen the margin
                # (at full width the bracket's own minimum and maximum are taken).
                s["margin"] *= 10
    return result


def exact_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact median of each column's non-null values (mean of the two middle ones for an even count).

    Null for a column without values.
    """
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in columns]).first().asDict()
    targets = {}
    for c in columns:
        n = counts[c]
        if n == 0:
            continue
        targets[c] = [(n + 1) // 2, n // 2 + 1] if n % 2 == 0 else [(n + 1) // 2]
    picked = kth_smallest(df, targets)
    out: dict[str, float | None] = {}
    for c in columns:
        if c not in targets:
            out[c] = None
            continue
        vals = [picked[c][k] for k in targets[c]]
        out[c] = sum(vals) / len(vals)
    return out


def approx_medians(df: DataFrame, columns: list[str], accuracy: int = ACCURACY) -> DataFrame:
    """One row per column: non-null count and an approximate median (a value of the column)."""
    aggs = []
    for c in columns:
        aggs.append(F.count(F.col(c)).alias(f"{c}__n"))
        aggs.append(F.percentile_approx(F.col(c), 0.5, accuracy).alias(f"{c}__m"))
    row = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__n`, `{c}__m`" for c in columns)
    return row.selectExpr(f"stack({len(columns)}, {stack}) AS (feature, non_null, fill_value)")


def global_index(df: DataFrame, order: list[str], name: str = "rank") -> DataFrame:
    """Add a 0-based position of each row in the global ``order`` (ascending, unique keys).

    Range partitioning spreads the rows over tasks in key order; each task
    sorts and numbers its own rows, and a per-partition offset (one row per
    partition, so its broadcast is bounded by the partition count) is added.
    The numbered rows are checkpointed: range boundaries come from a sample and
    may differ if they are computed again, so counts and positions must come
    from the same run.
    """
    from pyspark.sql import Window

    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_id", F.monotonically_increasing_id()).checkpoint()
              .withColumn("_part", F.shiftright("_id", 33)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    local = F.col("_id") - F.shiftleft("_part", 33)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (local + F.col("_offset")).cast("long")).drop("_part", "_id", "_offset"))


def group_percentile(df: DataFrame, keys: list[str], column: str, q: float, name: str = "percentile",
                     margin: float = 0.002) -> DataFrame:
    """Exact linearly interpolated ``q``-th percentile of ``column`` per group of ``keys``.

    Each group's sketch (``percentile_approx``, merged from partial
    aggregates) brackets the two order statistics the interpolation needs;
    only rows inside the bracket, a small share of the group, are ranked
    exactly. Groups whose bracket misses those ranks, which the sketch's
    error bound makes rare, take Spark's exact ``percentile`` instead.
    """
    from pyspark.sql import Window

    x = F.col(column)
    bounds = (df.where(x.isNotNull()).groupBy(*keys)
              .agg(F.count(x).alias("_n"),
                   F.percentile_approx(x, [max(0.0, q - margin), min(1.0, q + margin)], ACCURACY).alias("_b"))
              .select(*keys, "_n", F.get("_b", 0).alias("_lo"), F.get("_b", 1).alias("_hi")))
    pos = F.col("_n").cast("double") - F.lit(1.0)
    bounds = (bounds.withColumn("_k", F.floor(F.lit(q) * pos).cast("long"))
              .withColumn("_frac", F.lit(q) * pos - F.col("_k")))
    rows = df.where(x.isNotNull()).select(*keys, x.alias("_x")).join(bounds, keys)
    below = (rows.groupBy(*keys)
             .agg(F.count_if(F.col("_x") < F.col("_lo")).alias("_below"),
                  F.count_if(F.col("_x") <= F.col("_hi")).alias("_upto")))
    inside = rows.where((F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col("_hi")))
    w = Window.partitionBy(*keys).orderBy("_x")
    ranked = (inside.join(below, keys).withColumn("_r", F.col("_below") + F.row_number().over(w))
              .where((F.col("_r") == F.col("_k") + 1) | (F.col("_r") == F.least(F.col("_k") + 2, F.col("_n")))))
    picked = (ranked.groupBy(*keys)
              .agg(F.max(F.when(F.col("_r") == F.col("_k") + 1, F.col("_x"))).alias("_v1"),
                   F.max(F.when(F.col("_r") == F.least(F.col("_k") + 2, F.col("_n")), F.col("_x"))).alias("_v2"),
                   F.first("_frac").alias("_frac")))
    found = (picked.where(F.col("_v1").isNotNull() & F.col("_v2").isNotNull())
             .select(*keys, (F.col("_v1") + F.col("_frac") * (F.col("_v2") - F.col("_v1"))).alias(name)))
    missed = bounds.select(*keys).join(found.select(*keys), keys, "left_anti")
    exact = (df.join(missed, keys, "left_semi").groupBy(*keys)
             .agg(F.percentile(x, F.lit(q)).alias(name)))
    return found.unionByName(exact)
