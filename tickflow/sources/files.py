"""File operations that use the Hadoop FileSystem API to support any storage Spark can read."""

from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.uri = uri
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
        self._store = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._store.getFileStatus(self._path).isFile()

    def overlaps(self, other: "Location") -> bool:
        """Return whether the two paths are equal or one is nested under the other."""
        self_uri = self._full_name()
        other_uri = other._full_name()
        return self_uri.startswith(other_uri) or other_uri.startswith(self_uri)

    def has_entries(self) -> bool:
        """Return whether this is a non-empty directory, without a full listing."""
        return self.exists() and self._store.listStatusIterator(self._path).hasNext()

    def has_match(self, pattern: str) -> bool:
        """Return whether any path under this directory matches the glob ``pattern``."""
        return bool(self._store.globStatus((self / pattern)._path))

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        entries = self._store.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        """Read the entire file as text. Intended for small files."""
        with closing(self._store.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create or overwrite the file with ``text``, creating parent directories as needed."""
        with closing(self._store.create(self._path)) as stream:
            stream.write(text.encode())

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory, raising ``OSError`` if ``target`` already exists."""
        if target.exists() or not self._store.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def _full_name(self) -> str:
        return self._store.makeQualified(self._path).toString().rstrip("/") + "/"
