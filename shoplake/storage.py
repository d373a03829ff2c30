"""File utilities built on the Hadoop FileSystem API, so they work on any file system that Spark supports."""

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


class Storage:
    """Wraps the file system containing ``root``. For metadata only: data is always read and written by Spark jobs."""

    def __init__(self, spark: SparkSession, root: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, which resolves to the same location in any application."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names_in(self, folder: str) -> list[str]:
        paths = self._hadoop.FileUtil.stat2Paths(
            self._fs.listStatus(self._path(folder))
        )
        return sorted(path.getName() for path in paths)

    def folders_below(self, folder: str, partition_columns: Sequence[str]) -> list[str]:
        """List a dataset's partition directories as relative paths. Return ``[""]`` if it is unpartitioned."""
        if not partition_columns:
            return [""]
        if not self.exists(folder):
            return []
        names = [
            name
            for name in self.names_in(folder)
            if name.startswith(f"{partition_columns[0]}=")
        ]
        children = (
            (name, self.folders_below(f"{folder}/{name}", partition_columns[1:]))
            for name in names
        )
        return [
            f"{name}/{subpath}".rstrip("/")
            for name, subpaths in children
            for subpath in subpaths
        ]

    def date_in_order_of_name(self, folder: str) -> None:
        """Set increasing file modification times in name order, starting from the current time.

        Names are sorted by length first, so that part numbers with more digits come last.
        """
        for mtime_ms, name in enumerate(
            sorted(self.names_in(folder), key=len), time.time_ns() // 10**6
        ):
            self._fs.setTimes(self._path(f"{folder}/{name}"), mtime_ms, -1)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def replace_text(self, path: str, text: str) -> None:
        """Create or overwrite a file with an atomic rename, so readers never see a partial write."""
        # Use the raw local file system to avoid a checksum sidecar file, which cannot be renamed in the same step.
        is_local = self._fs.getUri().getScheme() == "file"
        fs = self._fs.getRawFileSystem() if is_local else self._fs
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        target = self._path(path)
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not is_local:
            overwrite = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            overwrite[0] = self._hadoop.Options.Rename.OVERWRITE
            self._hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
                temp_path, target, overwrite
            )
        elif not fs.rename(temp_path, target):
            raise OSError(f"Could not replace {path}.")


class TemporaryFolder(Storage):
    """A uniquely named directory under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._folder = self._path(self.path)
        self._fs.mkdirs(self._folder)
        self._fs.deleteOnExit(self._folder)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._folder)
        self._fs.delete(self._folder, True)
