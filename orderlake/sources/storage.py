"""Where the layers are stored, and the run instant stamped on landed rows.

Tables live under one root folder that every executor can reach:
``<root>/<layer>/<table>``. The root is the session setting
``spark.orderlake.warehouse`` when present, otherwise a folder inside the
shared ``spark.checkpoint.dir`` of the cluster. Library code never falls back
to a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_SETTING = "spark.orderlake.warehouse"


def _checkpoint_dir(spark: SparkSession) -> str | None:
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the stored layers, from the session's settings."""
    root = spark.conf.get(WAREHOUSE_SETTING, None)
    if root:
        return root.rstrip("/")
    ckpt = _checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/orderlake-warehouse"
    raise RuntimeError(
        f"set {WAREHOUSE_SETTING} or spark.checkpoint.dir to a folder shared by the cluster"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point Spark's checkpoints at the session's ``spark.checkpoint.dir`` if not yet done."""
    try:
        if spark.sparkContext.getCheckpointDir():
            return
    except Exception:
        return
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set")
    spark.sparkContext.setCheckpointDir(d)


def run_instant() -> dt.datetime:
    """The start instant of a run, as a time-zone aware UTC datetime."""
    return dt.datetime.now(dt.timezone.utc)


def stored_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there yet.

    Files may have different columns; each column is NULL where a file lacks it.
    With a ``schema`` Spark need not look into the files for their columns.

    Any other failure to read is raised: taking it for a missing table would
    let a merge replace stored rows with only the new ones.
    """
    try:
        reader = spark.read.schema(schema) if schema else spark.read.option("mergeSchema", True)
        return reader.parquet(path)
    except AnalysisException as error:
        # A partitioned table written without rows is a folder without data files.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


@dataclass(frozen=True)
class Warehouse:
    """Path-based table storage: one Parquet folder per table and layer."""

    root: str

    @classmethod
    def of(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        return cls((root or warehouse_root(spark)).rstrip("/"))

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def write(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        mode: str = "overwrite",
        partition_by: list[str] | None = None,
    ) -> str:
        path = self.path(layer, table)
        w = df.write.mode(mode)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return path

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        """A stored table; a column is NULL in the files that lack it."""
        return spark.read.option("mergeSchema", True).parquet(self.path(layer, table))

    def exists(self, spark: SparkSession, layer: str, table: str) -> bool:
        return stored_table(spark, self.path(layer, table)) is not None


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used before iterative algorithms that scan their input many times, so
    each pass reads stored rows instead of recomputing the plan, and lost
    executors are recovered from the stored copy.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
