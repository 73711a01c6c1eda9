"""Session settings the jobs rely on, and shared folders for their outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Calendar parts (year, month, start of month) of an instant depend on the
    session time zone; every job in this library reports them in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the cluster, setting it if needed.

    The folder named by ``spark.checkpoint.dir`` is used as is.  Only a local
    session without that setting (tests, a laptop) gets a fresh folder under
    the system temporary directory; a cluster must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and job outputs"
        )
    local = tempfile.mkdtemp(prefix="newsprism-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's outputs, under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/newsprism-runs/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that a local folder can be inspected with os."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any Hadoop-compatible file system."""
    if is_local_path(path):
        return os.path.exists(local_path(path))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas UDFs), once per application.

    The package is zipped (into the shared checkpoint folder when it is on a
    local or mounted file system, else next to the driver) and added with
    ``addPyFile``; a worker that can already import it is unaffected.
    """
    import shutil

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = run_folder(spark, "pyfiles")
    # addPyFile sends the archive from the driver, so it is built where the driver can write.
    target = local_path(folder) if is_local_path(folder) else tempfile.mkdtemp(prefix="newsprism-pyfiles-")
    os.makedirs(target, exist_ok=True)
    archive = shutil.make_archive(os.path.join(target, "newsprism"), "zip", os.path.dirname(package_dir), "newsprism")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Have the cluster's file system delete ``path``, made by this run, when the application ends."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    file_system.deleteOnExit(hadoop_path)


def materialize(df, name: str = "table"):
    """Write a frame as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage (a lost executor does not send later stages back to
    the sources) and computes the frame exactly once; readers of the copy get
    column pruning and filter pushdown like any Parquet table.  The copy is
    compressed well, since large texts are written most, and deleted when the
    application ends.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)
