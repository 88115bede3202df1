"""Small-file I/O and folder listings, using the same Hadoop file systems and credentials as Spark."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from ledgercast.errors import CommitConflictError


class Folder:
    """A folder on a Hadoop-compatible file system. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._codecs = getattr(
            spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.globStatus(self._child(pattern)) or []
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_start(self, name: str, max_bytes: int) -> bytes:
        """Read up to ``max_bytes`` from the start of a file, decompressing it if its extension matches a codec."""
        stream = self._fs.open(self._child(name))
        try:
            codec = self._codecs(self._fs.getConf()).getCodec(self._child(name))
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(
                    max_bytes
                )
            )
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file without overwriting an existing one.

        With concurrent writers, this is only guaranteed where rename is atomic and never overwrites, as on HDFS.
        """
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise CommitConflictError(f"{self.path}/{name} was written by someone else")

    def create_temporary_subfolder(self) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"temporary-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def subfolder_for_now(self) -> Iterator[str]:
        """Yield the path of a temporary subfolder that is deleted when the context exits."""
        temp_path = self.create_temporary_subfolder()
        try:
            yield temp_path
        finally:
            self._fs.delete(self._to_path(temp_path), True)


def get_input_size_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df`` without reading them."""
    get_folder = cache(partial(Folder, df.sparkSession))
    files = (unquote(file).rpartition("/") for file in df.inputFiles())
    return sum(get_folder(parent).size(name) for parent, _, name in files)


class VersionedDocument:
    """A small JSON document stored as one file per version, numbered sequentially from 1. The highest is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    @staticmethod
    def _file(version: int) -> str:
        return f"{version:010d}.json"

    def version(self) -> int:
        """Return the current version, or 0 if there is none. Binary search keeps this fast for long histories."""
        low, high = 0, 1
        while self._folder.has(self._file(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._folder.has(self._file(mid)) else (low, mid)
        return low

    def snapshot(self) -> tuple[int, dict | None]:
        """Return the current version and its value."""
        version = self.version()
        return version, (
            json.loads(self._folder.read_text(self._file(version))) if version else None
        )

    def read(self) -> dict | None:
        return self.snapshot()[1]

    def write(self, value: dict, based_on: int | None = None) -> None:
        """Commit a new version. If ``based_on`` is given, fail if that version is no longer current."""
        version = self.version() if based_on is None else based_on
        self._folder.create_text(
            self._file(version + 1), json.dumps(value, indent=1, ensure_ascii=False)
        )
