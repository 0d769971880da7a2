"""Column expressions shared by the operators: parsing, bucketing and rounding."""

from pitwall.functions.expressions import (
    clip, finite_or_null, nan_to_null, parse_duration, parse_number, sector_of, sector_flag,
)

__all__ = ["clip", "finite_or_null", "nan_to_null", "parse_duration", "parse_number",
           "sector_of", "sector_flag"]
