"""Directory operations using the Hadoop FileSystem API."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    @property
    def is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    @property
    def full_path(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def create(self) -> None:
        self._fs.mkdirs(self._location)

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted entry names starting with `prefix`, or `[]` if the directory is missing."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._fs.listStatus(self._location)
        )
        return sorted(name for name in entry_names if name.startswith(prefix))

    def move_to(self, destination: Folder) -> None:
        """Rename the directory to `destination`, which must not exist."""
        if destination.exists() or not self._fs.rename(
            self._location, destination._location
        ):
            raise OSError(f"cannot move {self.path} to {destination.path}")

    def remove(self) -> None:
        """Recursively delete the directory. Use only if the caller wrote it during this run."""
        self._fs.delete(self._location, True)
