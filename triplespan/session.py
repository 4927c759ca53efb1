"""Session settings and the shared working folder of a run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and partition counts
# from runtime sizes and splits skewed join partitions (hub nodes, frequent windows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "triplespan", conf: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    d = spark.sparkContext.getCheckpointDir()
    if d is None:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder shared by the cluster"
            )
        # A single-machine session without a configured folder: use a fresh local one.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="triplespan-"))
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def export_folder(spark: SparkSession, job: str) -> str:
    """The folder of all exports of ``job`` under the checkpoint folder; see ``sources.versions``."""
    return f"{checkpoint_root(spark)}/triplespan/exports/{job}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/triplespan/{job}/{uuid.uuid4().hex}"
