"""Hadoop FileSystem operations that Spark's readers and writers do not expose."""

from collections.abc import Generator
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._file_system.exists(self._entry(name))

    def is_folder(self) -> bool:
        """Return whether the path is a directory rather than a file or a glob pattern."""
        return self._file_system.isDirectory(self._to_path(self.path))

    def make(self, subdir: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._file_system.mkdirs(self._entry(subdir))

    def size(self, name: str) -> int:
        """Return a file's size in bytes."""
        return self._file_system.getFileStatus(self._entry(name)).getLen()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, failing if the target already exists."""
        target = self._entry(new_name)
        self._file_system.mkdirs(target.getParent())
        if self._file_system.exists(target) or not self._file_system.rename(
            self._entry(name), target
        ):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_blocks(self, name: str, block_size: int) -> Generator[bytes, None, None]:
        """Yield a file in blocks of `block_size` bytes, decompressed with the same codecs as Spark's readers."""
        codecs = getattr(
            self._spark._jvm, "org.apache.spark.sql.execution.datasources.CodecStreams"
        )
        stream = codecs.createInputStream(
            self._spark._jsparkSession.sessionState().newHadoopConf(), self._entry(name)
        )
        try:
            while block := bytes(stream.readNBytes(block_size)):
                yield block
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._file_system.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)
