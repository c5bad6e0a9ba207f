"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or a local disk, resolved with Spark's Hadoop config."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.location}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which is identical for equivalent paths."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def stamp(self) -> tuple[int, int]:
        """Return the modification time and total size in bytes of this file or directory."""
        modified_at = self._files.getFileStatus(self._path).getModificationTime()
        return modified_at, self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write to a temporary file, then rename it to this path, which must not already exist."""
        if self.exists():
            raise FileExistsError(self.location)
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"could not create {self.location}")
