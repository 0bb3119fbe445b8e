"""Small-file I/O and directory operations on any file system in the session's Hadoop configuration."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str, keep: str = "") -> str:
    """Escape the glob metacharacters recognized by Spark's readers, except those in ``keep``."""
    return re.sub(
        r"[\\*?\[\]{}]",
        lambda match: match[0] if match[0] in keep else "\\" + match[0],
        path,
    )


class Location:
    """A path on HDFS, an object store or a mounted file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        unqualified_path = self._to_path(path)
        self._fs = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified_path)

    def __str__(self) -> str:
        """Return the absolute path with its scheme, without percent-encoding."""
        return self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def total_bytes(self) -> int:
        """Return the size of this file, or the total size of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def entry_names(self) -> list[str]:
        """Return the names of this directory's immediate children, or an empty list if it does not exist."""
        return (
            [status.getPath().getName() for status in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def subfolders_holding(self, file_name: str) -> list[str]:
        """Return the names of the immediate subdirectories that contain ``file_name``."""
        root = str(self)
        return [
            name
            for name in self.entry_names()
            if self._fs.exists(self._to_path(f"{root}/{name}/{file_name}"))
        ]

    def replace_suffixes(self, old_suffix: str, new_suffix: str) -> None:
        """Replace a file name suffix in this directory, for writers whose output names are not configurable."""
        for path in (
            f"{self}/{name}" for name in self.entry_names() if name.endswith(old_suffix)
        ):
            if not self._fs.rename(
                self._to_path(path),
                self._to_path(path.removesuffix(old_suffix) + new_suffix),
            ):
                raise OSError(f"could not rename {path}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite this file."""
        self._write(self._path, text)

    def publish_text(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}")
        self._write(temp_path, text)
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"could not publish {self}")

    def _write(self, path, text: str) -> None:
        stream = self._fs.create(path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


class ManagedFolder(Location):
    """A new directory created and owned by this instance. Only managed directories are ever deleted."""

    def __init__(
        self, spark: SparkSession, parent: str, label: str, exact_name: bool = False
    ):
        self.name = label if exact_name else f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        if exact_name and self.exists():
            raise FileExistsError(f"{self} was not made by this run")
        self._fs.mkdirs(self._path)

    def remove_entry(self, name: str) -> None:
        self._fs.delete(self._to_path(f"{self}/{name}"), True)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
