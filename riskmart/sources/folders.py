"""Folder operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A path on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def holds(self, relative_path: str) -> bool:
        """Return whether ``relative_path`` exists under this folder."""
        return self.file_system.exists(self._child(relative_path))

    def make(self, name: str = "") -> None:
        """Create this folder, or the subfolder ``name``, if it does not exist."""
        self.file_system.mkdirs(self._child(name))

    def names(self) -> list[str]:
        """List file and subfolder names non-recursively. Return an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self.file_system.listStatus(self.hadoop_path)
        ]

    def data_files(self) -> list[tuple[str, int, int]]:
        """Recursively list the path, size and modification time of each file that isn't hidden from Spark."""
        files = []
        for status in self.file_system.listStatus(self.hadoop_path):
            if (
                (path := status.getPath().toString())
                .rpartition("/")[2]
                .startswith(("_", "."))
            ):
                continue
            if status.isFile():
                files.append((path, status.getLen(), status.getModificationTime()))
            else:
                files += Folder(self.spark, path).data_files()
        return files

    def any_data_file(self, name: str) -> str | None:
        """Return the relative path of one data file in the subfolder ``name``, if any, without a full listing."""
        statuses = self.file_system.listStatusIterator(self._child(name))
        while statuses.hasNext():
            file_name = statuses.next().getPath().getName()
            if not file_name.startswith(("_", ".")):
                return f"{name}/{file_name}"
        return None

    def _child(self, name: str):
        return self.hadoop_path.suffix(f"/{name}")
