"""Scratch storage that is shared by all executors and survives executor loss."""

from tempfile import mkdtemp
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fleetledger.session import unless_set

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = mkdtemp(prefix="fleetledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/fleetledger-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Like `materialize`, but as Parquet, for column pruning, small-file packing and accurate size statistics.

    A checkpoint inherits Spark's size estimate, which is multiplied across all upstream joins. With
    iterative joins, the number of digits in that estimate grows exponentially.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Like `materialize`, but let Spark delete upstream shuffle files without waiting for garbage collection."""
    with unless_set(df.sparkSession, _SHUFFLE_CLEANUP):
        # Spark reads the setting when a DataFrame is created, so create a new one with select("*").
        return materialize(df.select("*"))
