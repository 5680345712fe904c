"""File utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `Path` and `FileSystem` objects for `path`."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path, jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())


class Location:
    """A path on HDFS, an object store or local disk, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path, self._files = hadoop_path(spark, str(path))
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def from_root(self) -> str:
        """Return the absolute path without the scheme, host or trailing slash."""
        return self._files.makeQualified(self._path).toUri().getPath().rstrip("/")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def any_name(self) -> str | None:
        """Return one entry name without listing the whole directory, or None if it is empty."""
        statuses = self._files.listStatusIterator(self._path)
        return statuses.next().getPath().getName() if statuses.hasNext() else None

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the sorted matches."""
        statuses = self._files.globStatus(self._path) or []
        return sorted(status.getPath().toString() for status in statuses)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file if it does not exist."""
        self._files.createNewFile(self._path)

    def set_modified(self, epoch_ms: int) -> None:
        """Set the modification time, which determines the processing order in a file stream."""
        self._files.setTimes(self._path, epoch_ms, -1)
        if self._files.getFileStatus(self._path).getModificationTime() != epoch_ms:
            raise OSError(f"the file system of {self} does not keep modification times")

    def move_to(self, destination: "Location") -> None:
        """Rename this path to `destination`, which must not already exist."""
        if destination.exists() or not self._files.rename(
            self._path, destination._path
        ):
            raise OSError(f"could not move {self} to {destination}")
