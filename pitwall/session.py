"""Session settings and the shared storage folder.

Jobs that persist results (feature tables, datasets, models, stream
checkpoints) write below one shared folder: the one the cluster names in
``spark.checkpoint.dir``. It is read from the session, never invented here, so
that executors on every host see the same files.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a job relies on: UTC timestamps, adaptive execution with skew
# handling, Arrow transfer for pandas UDFs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "pitwall",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create or return a session with the settings above (local use and tests)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_sql_conf(spark)
    return spark


def apply_sql_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings above to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static in this deployment: keep the cluster's value
            pass


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query run inside as soon as it ends, not when memory is next collected."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the folder given to ``SparkContext.setCheckpointDir``; raises
    when neither is set, because a machine-local folder is not visible to the
    executors of a cluster.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            root = None
    if not root:
        sc_dir = spark.sparkContext.getCheckpointDir()
        if sc_dir:
            root = os.path.dirname(sc_dir.rstrip("/"))
    if not root and spark.sparkContext.master.startswith("local"):
        # Single-machine session: the local disk is the shared folder.
        root = _local_root()
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: point it at a folder "
                           "that every executor can read and write")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    ship_library(spark)
    return root.rstrip("/")


_LOCAL_ROOT: list[str] = []
_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of a local session.

    Pandas UDFs and state functions refer to functions of this package. In a
    ``local[...]`` session the package is zipped and added with
    ``addPyFile`` once per application, so workers import it whatever their
    working folder. On a cluster the package is deployed with the job
    (``--py-files`` or an installed wheel) and nothing is done here.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    import tempfile
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    fd, path = tempfile.mkstemp(prefix="pitwall-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(path)
    _SHIPPED.add(app)


def _local_root() -> str:
    if not _LOCAL_ROOT:
        import tempfile
        _LOCAL_ROOT.append(tempfile.mkdtemp(prefix="run-"))
    return _LOCAL_ROOT[0]


def dataset_key(spark: SparkSession, source: str) -> str:
    """Short name for an input folder and its single-file tables, so outputs of different inputs never mix.

    A replaced file (another size or time) gives another name. Tables that are
    folders may receive new files and keep the name, so their streams resume.
    """
    source = source.rstrip("/")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = sorted((s.getPath().getName(), s.getLen(), s.getModificationTime())
                   for s in (fs.listStatus(folder) if fs.exists(folder) else []) if s.isFile())
    digest = hashlib.sha1(repr((source, files)).encode()).hexdigest()[:10]
    return f"{os.path.basename(source) or 'data'}-{digest}"


_CODE_VERSION: list[str] = []


def code_version() -> str:
    """Short digest of this package's source: results of different code never share a folder."""
    if not _CODE_VERSION:
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        digest = hashlib.sha1()
        for folder, _, files in sorted(os.walk(pkg_dir)):
            for name in sorted(files):
                if name.endswith(".py"):
                    with open(os.path.join(folder, name), "rb") as fh:
                        digest.update(name.encode())
                        digest.update(fh.read())
        _CODE_VERSION.append(digest.hexdigest()[:10])
    return _CODE_VERSION[0]


def output_path(spark: SparkSession, source: str, *parts: str) -> str:
    """Folder for a stored result derived from the tables in ``source`` by this code version."""
    return "/".join([checkpoint_root(spark), "pitwall", code_version(), dataset_key(spark, source), *parts])
