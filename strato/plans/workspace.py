"""Where jobs keep what they write: a fresh folder per run under the shared checkpoint folder.

On a cluster the shared folder is the one the session names in
``spark.checkpoint.dir`` (or the context's checkpoint directory).  Only a
local-mode session without either gets a private temporary folder, so tests
and single-machine runs work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="strato-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that ``path`` lies in."""
    return spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers (pandas functions, ML).

    Zips the installed package once per application and adds it with
    ``addPyFile``; a deployment that already ships it with ``--py-files`` may
    skip this.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    package = os.path.dirname(root)
    base = os.path.dirname(package)
    path = os.path.join(tempfile.mkdtemp(prefix="strato-py-"), "strato.zip")
    with zipfile.ZipFile(path, "w") as z:
        for folder, _dirs, files in os.walk(package):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, base))
    sc.addPyFile(path)
    _SHIPPED.add(app)
