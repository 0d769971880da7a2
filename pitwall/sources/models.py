"""Fitted models as tables: parameter arrays, scalers and metadata.

A model is stored as rows ``(part, shape, values)`` in Parquet, a scaler as
rows ``(role, position, feature, mean, scale)`` and metadata as one JSON row.
Loading reads them back whole; their size is fixed by the model's layer sizes
(or the forest's tree count and depth), never by the data.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PARAM_SCHEMA = T.StructType([
    T.StructField("part", T.IntegerType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])

SCALER_SCHEMA = T.StructType([
    T.StructField("role", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
])


class ModelNotFound(FileNotFoundError):
    """No fitted model is stored at the given path."""


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))


def save_params(spark: SparkSession, path: str, params: list[np.ndarray]) -> None:
    rows = [(i, [int(s) for s in p.shape], [float(v) for v in np.ravel(p)])
            for i, p in enumerate(params)]
    spark.createDataFrame(rows, PARAM_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def load_params(spark: SparkSession, path: str) -> list[np.ndarray]:
    if not exists(spark, path):
        raise ModelNotFound(path)
    rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r.part)
    return [np.array(r["values"], dtype=np.float64).reshape(r["shape"]) for r in rows]


def save_scaler(spark: SparkSession, path: str, scalers: dict[str, list[tuple[str, float, float]]]) -> None:
    rows = [(role, i, f, float(m), float(s))
            for role, items in scalers.items() for i, (f, m, s) in enumerate(items)]
    spark.createDataFrame(rows, SCALER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def load_scaler(spark: SparkSession, path: str) -> dict[str, list[tuple[str, float, float]]]:
    if not exists(spark, path):
        raise ModelNotFound(path)
    out: dict[str, list] = {}
    for r in sorted(spark.read.parquet(path).collect(), key=lambda r: (r.role, r.position)):
        out.setdefault(r.role, []).append((r.feature, r.mean, r.scale))
    return out


def save_metadata(spark: SparkSession, path: str, meta: dict) -> None:
    spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "meta string") \
        .coalesce(1).write.mode("overwrite").parquet(path)


def load_metadata(spark: SparkSession, path: str) -> dict:
    if not exists(spark, path):
        raise ModelNotFound(path)
    return json.loads(spark.read.parquet(path).first().meta)


def save_table(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(path)
