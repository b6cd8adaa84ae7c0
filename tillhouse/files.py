"""Directory listing and small text file I/O on any file system Spark supports. Not used for table data."""

from __future__ import annotations

import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A thin wrapper around the Hadoop FileSystem API that uses the Spark session's credentials."""

    def __init__(self, spark: SparkSession):
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._lines = spark._jvm.java.io.BufferedReader
        self._characters = spark._jvm.java.io.InputStreamReader

    def _locate(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._conf), path

    def qualified(self, location: str) -> str:
        """Return the fully qualified URI of a location."""
        fs, path = self._locate(location)
        return fs.makeQualified(path).toString()

    def exists(self, location: str) -> bool:
        fs, path = self._locate(location)
        return fs.exists(path)

    def names(self, folder: str) -> list[str]:
        """Return sorted entry names, excluding hidden entries that Spark ignores, or ``[]`` for a missing folder."""
        fs, path = self._locate(folder)
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, folder: str) -> None:
        fs, path = self._locate(folder)
        fs.mkdirs(path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. Raise ``FileExistsError`` if the target already exists."""
        fs, path = self._locate(target)
        if fs.exists(path):
            raise FileExistsError(target)
        fs.mkdirs(path.getParent())
        if not fs.rename(self._path(source), path):
            raise OSError(f"Could not rename {source} to {target}")

    def remove(self, folder: str) -> None:
        fs, path = self._locate(folder)
        if not fs.delete(path, True):
            raise OSError(f"Could not remove {folder}")

    def first_line(self, location: str, blank: str = "") -> str | None:
        """Return the first non-blank line of a plain or compressed file without reading the rest.

        A line is blank if it is empty or contains only characters in ``blank``.
        """
        fs, path = self._locate(location)
        codec = self._codecs.getCodec(path)
        stream = codec.createInputStream(fs.open(path)) if codec else fs.open(path)
        with closing(self._lines(self._characters(stream, "UTF-8"))) as reader:
            lines = (
                line.removeprefix("\N{BYTE ORDER MARK}")
                for line in iter(reader.readLine, None)
            )
            return next((line for line in lines if line.strip(blank)), None)

    @cached_property
    def _codecs(self):
        return self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._conf
        )

    def read_text(self, location: str) -> str:
        fs, path = self._locate(location)
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, location: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_location = f"{location.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        fs, path = self._locate(temp_location)
        with closing(fs.create(path, False)) as stream:
            stream.write(bytearray(text.encode()))
        self.rename(temp_location, location)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)
