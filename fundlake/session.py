"""Session and storage-location helpers.

Jobs that stage or persist tables write under a caller-given root. When a
job needs scratch space of its own it uses the session's shared checkpoint
folder (``spark.checkpoint.dir``), which on a cluster must be a shared
file system; only a local-mode session without that setting falls back to a
private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "fundlake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up on first use in local mode."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for staged tables")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fundlake-ckpt-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under :func:`shared_dir` for one run."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging output)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p):
        fs.delete(p, True)


_SHIPPED: dict[int, set[str]] = {}


def ship_packages(spark: SparkSession, *packages: str) -> None:
    """Make Python packages importable by this session's Python workers.

    Code that runs in Python workers (Arrow and pandas batch functions)
    refers to its own modules by name. Where a package is not installed on
    the executors, it is zipped once per Spark context and distributed with
    ``addPyFile``.
    """
    import importlib
    import os
    import zipfile

    sc = spark.sparkContext
    done = _SHIPPED.setdefault(id(sc), set())
    for name in packages:
        if name in done:
            continue
        mod = importlib.import_module(name)
        pkg_dir = os.path.dirname(mod.__file__)
        base = os.path.dirname(pkg_dir)
        out = os.path.join(tempfile.mkdtemp(prefix="fundlake-py-"), f"{name}.zip")
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
            for d, _dirs, files in os.walk(pkg_dir):
                if "__pycache__" in d:
                    continue
                for f in files:
                    if f.endswith(".py"):
                        full = os.path.join(d, f)
                        zf.write(full, os.path.relpath(full, base))
        sc.addPyFile(out)
        done.add(name)
