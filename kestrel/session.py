"""Session-level helpers: where jobs write their tables.

Jobs that must persist tables (clean tables, quarantines, model tables,
histories, stream sinks) write below a base folder.  The base is the
caller's ``out`` argument when given, otherwise ``spark.checkpoint.dir``,
which on a cluster names a shared folder that every executor can reach.
Every run writes to a fresh sub-folder, so nothing written earlier is ever
removed or overwritten.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()
_ship_lock = threading.Lock()


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all "
            "executors, or pass an explicit output folder"
        )
    return str(base).rstrip("/")


def run_folder(spark: SparkSession, job: str, out: str | None = None) -> str:
    """A fresh, unique folder for one run of ``job``."""
    base = out.rstrip("/") if out else checkpoint_base(spark) + "/kestrel"
    return f"{base}/{job}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point SparkContext checkpoints at ``spark.checkpoint.dir``."""
    base = checkpoint_base(spark)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(base + "/rdd")
    except Exception:
        pass


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Jobs that run NumPy or pandas code inside tasks hand Spark functions
    that refer to this package, and every executor's Python worker imports
    it to run them.  Unless the package is installed on the executors, it
    has to travel with the application: it is zipped once per application
    on the machine running the Spark driver and added with ``addPyFile``,
    which copies it to every executor (including ones that join later) and
    puts it on their import path.
    """
    try:
        sc = spark.sparkContext
        app = sc.applicationId
    except Exception:
        return
    with _ship_lock:
        if app in _shipped:
            return
        pkg = os.path.dirname(os.path.abspath(__file__))
        zpath = os.path.join(tempfile.mkdtemp(prefix="kestrel-pkg-"), "kestrel.zip")
        with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as z:
            for root, dirs, files in os.walk(pkg):
                dirs[:] = [d for d in dirs if d != "__pycache__"]
                for f in files:
                    if f.endswith(".py") or f.endswith(".sql"):
                        full = os.path.join(root, f)
                        z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
        sc.addPyFile(zpath)
        _shipped.add(app)
