"""Scratch space in the cluster's shared folder, which survives executor loss."""

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from priceloom import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="priceloom-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return `out_dir` if provided, otherwise a unique path under the shared folder."""
    return out_dir or files.join(shared_folder(spark), "priceloom", uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in the shared folder and read it back to truncate its lineage.

    Unlike a checkpoint, this supports column pruning and gives Spark accurate size statistics.
    """
    folder = output_folder(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
