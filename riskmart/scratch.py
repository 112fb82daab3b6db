"""Checkpoints and scratch folders on shared storage, so that intermediate results survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from riskmart.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may run without one."""
    sc = spark.sparkContext
    active_checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or active_checkpoint_dir
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="riskmart-")
    if not active_checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named subfolder of the shared folder. It is deleted when the application exits."""
    folder = Folder(
        spark,
        f"{get_shared_folder(spark).rstrip('/')}/riskmart-{purpose}-{uuid.uuid4().hex}",
    )
    folder.make()
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder.path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
