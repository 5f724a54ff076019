"""Where jobs keep durable intermediate data.

Jobs that stage data, cut lineage or keep ledgers write under the shared folder that the
cluster names in ``spark.checkpoint.dir``. Only a local-mode session without that setting
gets a fresh folder of its own, so tests and laptops work without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only in local mode."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="paystar-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def join_path(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists, on the file system that Spark itself would use for the path."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, sorted; none where it doesn't exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in fs.listStatus(folder)) if fs.exists(folder) else []


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files in a folder and the folders below it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file in one step; fails where it exists already."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(marker):
        raise FileExistsError(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local-mode session.

    Jobs with Python operators (grouped pandas state) need the package on executors. On
    a cluster it is installed there like any dependency (``--py-files`` or a package
    install); in local mode it is zipped once, and Spark hands the archive to the workers.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED or not spark.sparkContext.master.startswith("local"):
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = tempfile.mkdtemp(prefix="paystar-")
    archive = shutil.make_archive(
        os.path.join(target, "paystar"), "zip", root_dir=os.path.dirname(pkg_dir), base_dir="paystar")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
