"""Table readers with declared schemas, and idempotent table writers.

Parquet is the storage format: column pruning and filter pushdown reach the
scan, and results partitioned by ``race_id`` let a job re-run one race by
overwriting only that race's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.schemas import TABLE_SCHEMAS


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


# Timing-system exports that separate their columns by semicolons; others use commas.
SEMICOLON_TABLES = {"race_results", "lap_sections"}


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def stored_bytes(spark: SparkSession, source: str, name: str) -> int:
    """Size of the files of table ``name``."""
    path = table_path(source, name)
    if not path_exists(spark, path):
        path = f"{source.rstrip('/')}/{name}.csv"
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(hpath).getLength()


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``source`` with its declared schema.

    The table is ``<name>.parquet`` or, where there is none, ``<name>.csv``;
    each may be one file or a folder of files.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        csv = f"{source.rstrip('/')}/{name}.csv"
        if not path_exists(spark, table_path(source, name)) and path_exists(spark, csv):
            return read_csv_table(spark, csv, name, ";" if name in SEMICOLON_TABLES else ",")
        reader = reader.schema(schema)
    return reader.parquet(table_path(source, name))


def read_csv_table(spark: SparkSession, paths, name: str, sep: str = ",") -> DataFrame:
    """Read delimited text exports of table ``name`` without loss.

    Quoted values may hold separators, line breaks and doubled quotes; text keeps
    its padding. Header names are trimmed and bound by name to the declared
    schema, so extra columns are ignored and missing ones are null. Empty text is
    null. In files whose lines end in CR LF, line breaks within values become LF.
    All files of ``paths`` must have the same columns in the same order.
    A file is read by one task, as its line breaks may lie within values.
    """
    from pyspark.sql import functions as F

    raw = spark.read.options(header=True, sep=sep, quote='"', escape='"', multiLine=True, maxCharsPerColumn=-1,
                             ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(paths)
    named = raw.toDF(*[c.strip() for c in raw.columns])

    def column(field):
        if field.name not in named.columns:
            return F.lit(None).cast(field.dataType)
        return F.nullif(F.col(f"`{field.name}`"), F.lit("")).try_cast(field.dataType)

    return named.select(*[column(field).alias(field.name) for field in TABLE_SCHEMAS[name].fields])


def write_partitioned(df: DataFrame, path: str, partition_by: str = "race_id") -> None:
    """Write ``df`` partitioned by ``partition_by``; re-running replaces only the partitions written.

    Rows are first gathered by partition, in pieces of even size, so that a
    partition gets few files. A dynamic overwrite leaves no ``_SUCCESS`` file;
    it is added at the end, for jobs that reuse complete tables.
    """
    (df.hint("rebalance", partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(path))
    context = df.sparkSession.sparkContext
    marker = context._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    marker.getFileSystem(context._jsc.hadoopConfiguration()).create(marker, True).close()


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as one unpartitioned table, replacing any earlier version."""
    df.write.mode("overwrite").parquet(path)


def read_written(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read back a written table with its columns in the given order."""
    return spark.read.parquet(path).select(*columns)
