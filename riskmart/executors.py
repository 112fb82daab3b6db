"""Make this package importable in the executors' Python workers, whether or not it is installed there."""

import io
import threading
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from riskmart.scratch import create_scratch_folder
from riskmart.sources.folders import Folder

_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to the executors via the shared scratch directory, once per session."""
    with _SHIP_LOCK:
        _upload_package(spark)


@cache
def _upload_package(spark: SparkSession) -> None:
    package_root = Path(__file__).parent
    # If the package was imported from an archive, --py-files has already distributed it to the executors.
    if not package_root.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in sorted(package_root.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_root.parent).as_posix(),
                source_file.read_bytes(),
            )
    scratch_dir = create_scratch_folder(spark, "code")
    target = Folder(spark, f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip")
    stream = target.file_system.create(target.hadoop_path)
    stream.write(zip_buffer.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(
        target.file_system.makeQualified(target.hadoop_path).toString()
    )
