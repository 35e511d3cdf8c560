"""File and directory operations on any Hadoop-compatible file system (HDFS, S3A, local)."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on the cluster's storage. ``location / "name"`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self.resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        fs, path = self.resolve()
        return fs.isFile(path)

    def find(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths under this location that match a glob pattern."""
        fs, path = (self / pattern).resolve()
        depth = pattern.count("/") + 1
        matches = (status.getPath().toString() for status in fs.globStatus(path) or ())
        return sorted("/".join(match.split("/")[-depth:]) for match in matches)

    def make_folder(self) -> None:
        """Create the directory and its parents if they don't exist."""
        fs, path = self.resolve()
        fs.mkdirs(path)

    def touch(self) -> None:
        """Create an empty marker file."""
        fs, path = self.resolve()
        fs.create(path, True).close()

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. The target must not exist."""
        (fs, path), (_, target_path) = self.resolve(), target.resolve()
        fs.mkdirs(target_path.getParent())
        if target.exists() or not fs.rename(path, target_path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def resolve(self) -> tuple:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
