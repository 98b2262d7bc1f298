"""Session construction and shared-folder helpers.

Every job that needs scratch space (checkpoints, staged outputs, stream state)
asks for it here. On a cluster the folder must be shared, so it comes from the
session: ``spark.fleetspark.workdir`` if set, otherwise a ``fleetspark``
folder beside ``spark.checkpoint.dir``. Only a local-mode session may fall back
to a fresh folder on the local disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKDIR_CONF = "spark.fleetspark.workdir"


def build_session(master: str = "local[*]", app: str = "fleetspark", shuffle_partitions: int = 8,
                  extra: dict | None = None, driver_memory: str = "16g") -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    Adaptive execution stays on so joins pick broadcast or sort-merge from
    runtime sizes and split skewed partitions; the session zone is UTC so
    timestamps without zone are read as written.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """Root of the shared scratch space for this session."""
    conf = spark.conf
    root = conf.get(WORKDIR_CONF, None)
    if root:
        return root
    ckpt = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/") + "/fleetspark"
    if not _is_local(spark):
        raise RuntimeError(
            f"no shared folder configured: set spark.checkpoint.dir or {WORKDIR_CONF}")
    root = tempfile.mkdtemp(prefix="fleetspark-")
    conf.set(WORKDIR_CONF, root)
    return root


def new_workdir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root."""
    path = f"{shared_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or (shared_root(spark).rstrip("/") + "/checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder.

    Used where a plan is read twice and must give the same rows both times
    (for example a sort whose partition layout is numbered), and to keep long
    iterative plans short. Survives executor loss, unlike a local checkpoint.
    Shuffle files that only served to compute ``df`` are removed at once, or a job
    of many steps would hold those of all its steps on the executors' disks.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(_CLEAN_SHUFFLES)
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    try:
        own = df.select("*")  # a plan takes this setting when it is made
    finally:
        spark.conf.set(_CLEAN_SHUFFLES, before)
    return own.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application.

    Grouped Arrow UDFs reference functions of this package by module name,
    so Python workers on every executor must be able to import it.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    import fleetspark
    package_dir = os.path.dirname(os.path.abspath(fleetspark.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="fleetspark-pkg-"), "fleetspark.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(app)
