"""File utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> "Location":
        """Return the location of the named file or folder inside this folder."""
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )

    def first_line(self, max_bytes: int = 4096) -> str:
        """Read the first line of a text file, up to ``max_bytes``, decompressing if needed."""
        hadoop = self._spark._jvm.org.apache.hadoop
        codec = hadoop.io.compress.CompressionCodecFactory(
            self._file_system.getConf()
        ).getCodec(self._hadoop_path)
        stream = self._file_system.open(self._hadoop_path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            return (
                bytes(stream.readNBytes(max_bytes))
                .decode("utf-8-sig", "replace")
                .partition("\n")[0]
                .rstrip("\r")
            )
        finally:
            stream.close()

    def size(self) -> int:
        """Return the total size in bytes of the file or folder, including subfolders."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def make_folder(self) -> str:
        """Create the folder if it is missing, and return its fully qualified URI."""
        self._file_system.mkdirs(self._hadoop_path)
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically. An existing file is never overwritten."""
        folder, _, name = self.path.rpartition("/")
        temp_file = Location(self._spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(target.path)


class OwnFolder(Location):
    """A folder created by the current run. This is the only kind of path that the library ever deletes."""

    @classmethod
    def within(cls, spark: SparkSession, parent: str, prefix: str) -> "OwnFolder":
        """Return a new, uniquely named folder location under ``parent``."""
        return cls(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def child(self, name: str) -> "OwnFolder":
        """Return the named subfolder, also owned by the current run."""
        return OwnFolder(self._spark, f"{self.path}/{name}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)

    def remove_at_exit(self) -> None:
        """Create the folder if it is missing, and register it for deletion when the application exits."""
        self.make_folder()
        self._file_system.deleteOnExit(self._hadoop_path)


def read_first_bytes(
    spark: SparkSession, uris: Iterable[str], n_bytes: int
) -> Iterator[bytes]:
    """Read the first ``n_bytes`` bytes of each file concurrently, decompressing as Spark's readers do."""
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    uri_class = jvm.java.net.URI
    path_class = jvm.org.apache.hadoop.fs.Path
    open_stream = (
        jvm.org.apache.spark.sql.execution.datasources.CodecStreams.createInputStream
    )

    def read_head(uri: str) -> bytes:
        stream = open_stream(hadoop_conf, path_class(uri_class(uri)))
        try:
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    with ThreadPoolExecutor() as pool:
        yield from pool.map(read_head, uris)
