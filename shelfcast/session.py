"""Spark session and shared-folder helpers.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (shared storage on a cluster). The
folder is read from the session; a private one is created only for a local
session that has none, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.shelfcast.output.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "shelfcast") -> SparkSession:
    """A local session with the settings the library expects (AQE on, UTC, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if a local session lacks one."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return sc.getCheckpointDir() or found
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="shelfcast-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    """Root folder for written tables: ``spark.shelfcast.output.dir`` or one beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_dir(spark).rstrip("/")
    # getCheckpointDir() adds a per-application folder; keep outputs beside it so reruns find them.
    parent = root.rsplit("/", 1)[0] if _looks_generated(root) else root
    return f"{parent}/shelfcast-output"


def _looks_generated(path: str) -> bool:
    tail = path.rsplit("/", 1)[-1]
    try:
        uuid.UUID(tail)
        return True
    except ValueError:
        return False


def dataset_key(data_dir: str) -> str:
    """A short, stable folder name for one input data folder, so outputs of different folders never mix."""
    import hashlib

    clean = data_dir.rstrip("/")
    tail = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in clean.rsplit("/", 1)[-1])
    return f"{tail}-{hashlib.sha1(clean.encode()).hexdigest()[:8]}"


def output_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder of one output table of the data folder ``data_dir``."""
    return "/".join([output_root(spark), dataset_key(data_dir), *parts])


def scratch_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A fresh folder for one call's own materialized table (never shared with another call)."""
    return output_path(spark, data_dir, "scratch", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a frame reliably (survives executor loss) and drop its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def dealt_by(saved: DataFrame, *keys: str) -> DataFrame:
    """Checkpointed rows dealt by ``keys``, to as many tasks as they were saved in and a few for each core at least.

    Spark deals out rows by their size alone. Model fits cost far more than
    their few bytes suggest, and would otherwise share one or two tasks.
    """
    tasks = max(saved.rdd.getNumPartitions(), 3 * saved.sparkSession.sparkContext.defaultParallelism)
    return saved.repartition(tasks, *keys)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if a path exists on whatever file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme (for local helpers only)."""
    return path[5:] if path.startswith("file:") else path


__all__ = [
    "local_session",
    "checkpoint_dir",
    "output_root",
    "output_path",
    "dataset_key",
    "scratch_path",
    "cut_lineage",
    "dealt_by",
    "path_exists",
    "local_path",
]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers (once per application).

    Grouped pandas functions are pickled by reference to their module, so the
    executors need the package itself; it is zipped and added with
    ``addPyFile``, which distributes it to every executor.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="shelfcast-code-")
    archive = os.path.join(folder, "shelfcast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
