"""Session settings and the shared work folder for checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


#: Objects may repeat a key; its last value counts, as in other JSON readers.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "helioflow") -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config(REPEATED_KEYS, "true")
        .getOrCreate()
    )


def _local(path: str) -> str:
    """``file:`` URIs as plain paths; other schemes unchanged."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master without that setting, a fresh folder is created and used
    as the checkpoint folder; a cluster must name a shared folder itself.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_DIR, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return _local(root)
    current = sc.getCheckpointDir()
    if current:
        return _local(current)
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="helioflow-")
    sc.setCheckpointDir(root)
    return _local(sc.getCheckpointDir() or root)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of job ``name`` under the checkpoint root."""
    path = os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers (like ``--py-files``), once per context.

    Needed by jobs that run Python inside tasks: Arrow-batched fetchers and response
    landing. The archive is built in memory and written under the shared checkpoint
    folder, from where Spark hands it to every executor.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package)))
    target = os.path.join(checkpoint_root(spark), f"_lib-{uuid.uuid4().hex[:12]}", "helioflow.zip")
    if "://" in target and not target.startswith("file:"):
        jvm = sc._jvm
        path = jvm.org.apache.hadoop.fs.Path(target)
        out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path)
        out.write(bytearray(buffer.getvalue()))
        out.close()
    else:
        local = target.removeprefix("file:")
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(local, "wb") as f:
            f.write(buffer.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(key)


def bound_arrow_batches(spark: SparkSession, most: int = 4 << 20) -> None:
    """Lets Spark hand rows to Python workers in batches of about ``most`` bytes from now on.

    By default a batch holds up to 10,000 rows or 64 MB, and the executor and each of its
    workers hold several copies of it.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", most)


def size_for_cluster(spark: SparkSession, shuffle_partitions: int, partition_bytes: str = "256m") -> None:
    """Settings for large inputs: enough shuffle partitions for the largest shuffle
    (its bytes / ``partition_bytes``), left to adaptive execution to coalesce small
    ones and split skewed ones, and scan splits of the same size."""
    spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", partition_bytes)
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.files.maxPartitionBytes", partition_bytes)
