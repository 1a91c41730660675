"""The shared folder where jobs keep checkpoints and intermediate tables.

On a cluster this must be storage every executor and the Spark driver can
reach, never a machine-local temporary folder.  The folder is the one the
session names in ``spark.checkpoint.dir`` (or the Spark context's checkpoint
directory); the library never invents one.
"""

from pyspark.sql import DataFrame, SparkSession

from readership.sources import fs


class WorkspaceNotSet(RuntimeError):
    pass


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, qualified."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise WorkspaceNotSet(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder shared by the cluster"
        )
    return fs.qualify(spark, configured).rstrip("/")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run's own files."""
    path = f"{shared_dir(spark)}/{fs.unique_name(purpose)}"
    fs.mkdirs(spark, path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the session's shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()
