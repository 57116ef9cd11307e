"""Session helpers: a configured SparkSession and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# A session is one instrument on one UTC trading day.
SESSION_KEYS = ("symbol", "trade_date")


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "booklake") -> SparkSession:
    """Create (or reuse) a session configured the way the operators expect.

    UTC session time, AQE with partition coalescing and skew-join splitting,
    Arrow transfer for the Python operators, and no web UI. The master, the
    memory and the number of shuffle partitions are those of the cluster or
    of ``spark-submit``; naming a master is for local runs.
    """
    builder = SparkSession.builder.appName(app)
    if master is not None:
        builder = builder.master(master).config("spark.driver.memory", "8g")
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def ensure_utc(spark: SparkSession) -> None:
    """Market time is UTC: dates of sessions and file names are UTC dates."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    found = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if found:
        return found
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    return conf or None


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    The cluster names its shared folder in ``spark.checkpoint.dir``. When the
    setting is absent and Spark runs in local mode (tests, a laptop), a
    temporary folder is made and registered as the checkpoint directory. On a
    cluster without the setting this raises: a machine-local folder is not
    visible to other executors.
    """
    base = _checkpoint_dir(spark)
    if base is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lake jobs")
        base = tempfile.mkdtemp(prefix="booklake-")
        spark.sparkContext.setCheckpointDir(base)
        base = _checkpoint_dir(spark) or base
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Reliably checkpoint ``df`` into the shared checkpoint folder and return the copy.

    Used where one expensive result (the replayed books) feeds several
    outputs: later stages read the checkpoint instead of replaying again,
    and a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    if _checkpoint_dir(spark) is None:
        shared_dir(spark, "checkpoint")
    else:
        sc = spark.sparkContext
        if not (hasattr(sc, "getCheckpointDir") and sc.getCheckpointDir()):
            sc.setCheckpointDir(_checkpoint_dir(spark))
    return df.checkpoint(eager=True)
