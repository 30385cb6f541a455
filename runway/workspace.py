"""Where jobs keep their outputs, checkpoints and tables.

Every job run gets a fresh folder under the cluster's shared folder, the one
named by ``spark.checkpoint.dir``. Executors can be lost at any time, so
intermediate results are written there (never to a machine-local folder)
and lineage is cut with ``checkpoint()`` or a written table, never with a
local checkpoint. A folder of its own is only made when the session runs in
local mode and names no shared folder.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the cluster, from ``spark.checkpoint.dir``.

    In local mode with no such setting, a folder is made and set as both the
    setting and the context's checkpoint folder.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    context = _context(spark)
    if not configured and context is not None:
        configured = context.getConf().get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.conf.get("spark.master", None) or (context.master if context is not None else "")
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a folder all executors share"
        )
    folder = tempfile.mkdtemp(prefix="runway-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    if context is not None:
        context.setCheckpointDir(folder)
    return folder


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions that have none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def cut_lineage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later actions read the written files instead of recomputing the plan,
    and a lost executor cannot take the result with it. ``path`` defaults
    to a new folder under the shared folder.
    """
    spark = df.sparkSession
    target = path or f"{shared_dir(spark)}/runway/materialized/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


@dataclass(frozen=True)
class RunSpace:
    """A fresh folder for one job run, with a catalog database of its own if it makes tables."""

    spark: SparkSession
    root: str
    database: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, name: str) -> str:
        """Full name of one of the run's tables; the database is created with the first."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/warehouse'")
        return f"`{self.database}`.`{name}`"


def new_run(spark: SparkSession, label: str) -> RunSpace:
    """A new run folder named after ``label``."""
    token = uuid.uuid4().hex[:12]
    root = f"{shared_dir(spark)}/runway/{label}-{token}"
    return RunSpace(spark, root, f"runway_{label}_{token}".replace("-", "_"))
