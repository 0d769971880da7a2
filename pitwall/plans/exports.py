"""Loading a season's delimited text exports into typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.reshape import union_batches
from pitwall.schemas import TABLE_SCHEMAS
from pitwall.sources.tables import SEMICOLON_TABLES, read_csv_table, read_table, table_path, write_table


def completeness(table: DataFrame, name: str) -> DataFrame:
    """Per race and column: the race's rows and how many have a value in that column."""
    counts = table.groupBy(F.col("race_id").alias("race")).agg(F.count("*").alias("rows"), *(F.count(c).alias(c) for c in table.columns))
    return (counts.unpivot(["race", "rows"], table.columns, "column_name", "non_null")
            .select(F.lit(name).alias("table_name"), F.col("race").alias("race_id"), "column_name", "rows", "non_null"))


def import_exports(spark: SparkSession, batches: dict[str, list[str]], target: str) -> DataFrame:
    """Load the export folders of each table into ``target`` and report how complete the tables are.

    ``batches`` gives for each table name the folders or files of its batches. The
    files of a batch have the same columns; batches may lack some or have them in
    another order, and are united by name. All rows are kept, repeated ones too.
    """
    for name, paths in batches.items():
        separator = ";" if name in SEMICOLON_TABLES else ","
        read = [read_csv_table(spark, path, name, separator) for path in paths]
        write_table(union_batches(*read).select(*TABLE_SCHEMAS[name].fieldNames()), table_path(target, name))
    return reduce(DataFrame.unionByName, [completeness(read_table(spark, target, name), name) for name in batches])
