"""Built-in column expressions for parsing and bucketing telemetry values.

All of these compile to JVM expressions inside whole-stage code generation;
none calls Python per row. Casts are ``try_cast`` so that, under ANSI mode,
dirty text becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.schemas import SECTOR_CUTS

# A finite decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# Fields of a clock time: unsigned digits with an optional fraction.
FIELD = r"(\d+(\.\d*)?|\.\d+)"
CLOCK_MS_PATTERN = rf"^{FIELD}:{FIELD}$"
CLOCK_HMS_PATTERN = rf"^{FIELD}:{FIELD}:{FIELD}$"

_INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def finite_or_null(x: Column) -> Column:
    """Null unless ``x`` is a finite double (NaN and infinities become null)."""
    return F.when(~F.isnan(x) & (x != F.lit(_INF)) & (x != F.lit(-_INF)), x)


def nan_to_null(x: Column) -> Column:
    return F.when(~F.isnan(x), x)


def parse_number(c) -> Column:
    """Text to double: the trimmed text must be a finite decimal number, else null."""
    s = strip_ws(c)
    return finite_or_null(F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double")))


def parse_duration(c) -> Column:
    """Timing text to seconds.

    ``M:S`` gives 60*M + S, ``H:M:S`` gives 3600*H + 60*M + S and a single
    field gives its number. Null, empty or anything else gives null.
    """
    s = strip_ws(c)
    parts = F.split(s, ":")

    def part(i: int) -> Column:
        return F.get(parts, i).try_cast("double")

    return finite_or_null(
        F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
        .when(s.rlike(CLOCK_MS_PATTERN), part(0) * 60 + part(1))
        .when(s.rlike(CLOCK_HMS_PATTERN), part(0) * 3600 + part(1) * 60 + part(2)))


def sector_of(progress, cuts=SECTOR_CUTS) -> Column:
    """Right-closed bins of lap progress: (0, 0.28] S1, (0.28, 0.71] S2, (0.71, 1] S3, else null."""
    p = _col(progress)
    expr = None
    for name, lo, hi in cuts:
        cond = (p > F.lit(float(lo))) & (p <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def sector_flag(sector, name: str) -> Column:
    """1.0 when the sector equals ``name``, else 0.0 (a null sector gives 0.0)."""
    return F.when(_col(sector) == F.lit(name), F.lit(1.0)).otherwise(F.lit(0.0))


def clip(x: Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi], keeping null as null (``least``/``greatest`` alone skip nulls)."""
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(float(lo))), F.lit(float(hi))))
