"""Running streams to completion and writing micro-batches exactly once.

``foreachBatch`` may replay a micro-batch after a failure. Every writer here
puts a batch's rows in a folder named by its batch id and overwrites that
folder, so a replay replaces its own earlier output instead of adding to it.
Keyed snapshots are rewritten as a new version per batch id and readers take
the newest complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.sources.models import exists

EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def run_available(writer, checkpoint: str, query_name: str | None = None) -> None:
    """Start ``writer`` (a DataStreamWriter) on everything available now and wait for it.

    No batches without data are run: state with a time limit asks for them without end.
    """
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        w = w.queryName(query_name)
    conf = SparkSession.active().conf
    before = conf.get(EMPTY_BATCHES)
    conf.set(EMPTY_BATCHES, "false")
    try:
        q = w.start()
    finally:
        conf.set(EMPTY_BATCHES, before)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to ``path/batch=<id>`` (a replay overwrites its own folder)."""
    df.write.mode("overwrite").format(fmt).save(f"{path}/batch={batch_id}")


def read_numbered_batches(spark: SparkSession, path: str) -> DataFrame:
    """All written micro-batches of ``path`` as one table, with the column ``batch``."""
    return spark.read.option("basePath", path).parquet(f"{path}/batch=*")


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All written micro-batches of ``path`` as one table (the batch column dropped)."""
    if not exists_any(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    return read_numbered_batches(spark, path).drop("batch")


def exists_any(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return any(st.getPath().getName().startswith("batch=") for st in fs.listStatus(hpath))


def _versions(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if name.startswith("v=") and exists(spark, f"{path}/{name}"):
            out.append(int(name[2:]))
    return sorted(out)


def read_snapshot(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The newest complete version of a keyed snapshot table."""
    versions = _versions(spark, path)
    if not versions:
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{path}/v={versions[-1]}")


def upsert_snapshot(updates: DataFrame, path: str, batch_id: int, keys: list[str]) -> None:
    """New version ``batch_id`` of the snapshot: earlier rows of other keys plus ``updates``.

    Versions written for later batch ids are ignored, so a replayed batch
    rebuilds exactly the version it wrote before.
    """
    spark = updates.sparkSession
    earlier = [v for v in _versions(spark, path) if v < batch_id]
    if earlier:
        base = spark.read.parquet(f"{path}/v={earlier[-1]}")
        merged = base.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    else:
        merged = updates
    merged.write.mode("overwrite").parquet(f"{path}/v={batch_id}")
