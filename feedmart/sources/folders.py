"""File system utilities for any storage Spark is configured to use (HDFS, object stores, local)."""

import os
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder accessed through the session's Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def delete(self) -> None:
        """Delete the path recursively. Use only for scratch folders created by the current run."""
        self._file_system.delete(self._hadoop_path, True)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        return sorted(status.getPath().getName() for status in statuses)

    def depth(self) -> int:
        """Return the number of segments in the fully qualified path, including the scheme and host."""
        qualified_path = self._file_system.makeQualified(self._hadoop_path).toString()
        return sum(1 for segment in qualified_path.split("/") if segment)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Atomically create a text file in this folder. Return False if it already exists.

        Exactly one concurrent writer succeeds on local disks and on stores whose rename is atomic
        and never overwrites, such as HDFS. Object stores that rename by copying give no such guarantee.
        """
        temp_file = self / f".draft-{uuid4().hex}"
        target_file = self / name
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._file_system.getUri().getScheme() != "file":
            return not target_file.exists() and self._file_system.rename(
                temp_file._hadoop_path, target_file._hadoop_path
            )
        # Use a hard link, which fails if the target exists. A local rename would overwrite it.
        try:
            os.link(
                *(
                    self._file_system.pathToFile(file._hadoop_path).getPath()
                    for file in (temp_file, target_file)
                )
            )
        except FileExistsError:
            return False
        finally:
            temp_file.delete()
        return True

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def list_scan_files(scan_df: DataFrame) -> DataFrame:
    """Return the `path` of each file in a scan's file index, without loading the listing into Python.

    The listing includes empty files, which produce no rows in the scan itself.
    """
    spark = scan_df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    ).toDF("path")
