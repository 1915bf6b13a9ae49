"""Lightweight file operations on the Hadoop file system configured for Spark."""

import copy
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_MAX_OPEN_FILES = 32
_FILES_PER_THREAD = 16


def read_first_lines(spark: SparkSession, paths: Sequence[str]) -> list[str | None]:
    """Return the first line of each UTF-8 file, decompressed with Spark's codecs, or None for an empty file."""
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(hadoop_conf)
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    stream_reader = jvm.java.io.InputStreamReader
    buffered_reader = jvm.java.io.BufferedReader

    def read_first_line(name: str) -> str | None:
        path = hadoop_path(name)
        codec = codecs.getCodec(path)
        stream = path.getFileSystem(hadoop_conf).open(path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            line = buffered_reader(stream_reader(stream, "UTF-8")).readLine()
        finally:
            stream.close()
        return line and line.removeprefix("\N{BYTE ORDER MARK}")

    with ThreadPoolExecutor(
        min(len(paths) // _FILES_PER_THREAD + 1, _MAX_OPEN_FILES)
    ) as pool:
        return list(pool.map(read_first_line, paths))


class Folder:
    """A folder on shared storage, accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Folder":
        subfolder = copy.copy(self)
        subfolder.path = self.path_of(name)
        return subfolder

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in any session."""
        return self._fs.makeQualified(self._entry()).toString()

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def _entry(self, name: str = ""):
        return self._hadoop_path(self.path_of(name))

    def contains(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._fs.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._entry()):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._entry())
        )

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._fs.mkdirs(self._entry())

    def create_temporary(
        self, prefix: str, survives_exit: bool = False
    ) -> tuple["Folder", Callable[[], None]]:
        """Create a uniquely named subfolder and return it with a cleanup function.

        The subfolder is also deleted on exit unless `survives_exit` is set.
        """
        name = f"{prefix}-{uuid.uuid4().hex}"
        temp_path = self._entry(name)
        self._fs.mkdirs(temp_path)
        if not survives_exit:
            self._fs.deleteOnExit(temp_path)

        def cleanup() -> None:
            self._fs.delete(temp_path, True)
            self._fs.cancelDeleteOnExit(temp_path)

        return self / name, cleanup

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file; see `publish_bytes`."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file. An existing file is never overwritten."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.contains(new_name) or not self._fs.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise FileExistsError(
                f"cannot create {self.path_of(new_name)}; is another job writing there?"
            )
