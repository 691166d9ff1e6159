"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "sparkcell",
                  shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings the operators expect.

    AQE stays on so joins switch to broadcast only when runtime sizes allow
    it, the session time zone is UTC (all timestamps in the data are UTC) and
    the web UI is off.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in extra.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local session, such as
    in tests, may leave it unset: a folder under the system temporary directory
    is then created and registered. On a cluster that folder would be a
    different one on every machine, so a missing setting is an error there.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to storage that the driver and all executors share")
        base = os.environ.get("TMPDIR", "/tmp")
        conf_dir = os.path.join(base, f"sparkcell-{uuid.uuid4().hex[:12]}")
        spark.conf.set("spark.checkpoint.dir", conf_dir)
    jsc = spark.sparkContext._jsc
    if jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(conf_dir)
    return conf_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared work folder for one intermediate table."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: dict = {}


def ensure_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Operators that run NumPy kernels in ``mapInPandas`` / ``applyInPandas``
    call the package's functions, so the package is zipped once per
    application and added with ``addPyFile`` (Spark copies it to every
    executor).
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if _SHIPPED.get("app") == app:
        return
    import importlib.util
    import tempfile
    import zipfile

    spec = importlib.util.find_spec("sparkcell")
    pkg_dir = os.path.dirname(spec.origin)
    root = os.path.dirname(pkg_dir)
    out_dir = tempfile.mkdtemp(prefix="sparkcell-pkg-")
    zip_path = os.path.join(out_dir, "sparkcell.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(zip_path)
    _SHIPPED["app"] = app
