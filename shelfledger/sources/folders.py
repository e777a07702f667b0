"""File listing and marker files on any Hadoop-compatible file system. This module does not process row data."""

import re
from collections.abc import Iterator, Sequence
from contextlib import closing
from itertools import count, filterfalse, takewhile

from pyspark.sql import SparkSession

_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|_spark_metadata|\..*\.crc")
# At the end of a glob, this matches directories only. An unescaped dot would be removed by path normalization.
_CURRENT_DIR_PATTERN = r"\."


class Folder:
    """A directory at a path or URI, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._locate("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def depth(self) -> int:
        """The number of components in the directory's absolute path."""
        return self._files.makeQualified(self._locate("")).depth()

    def exists(self, name: str = "") -> bool:
        """Return whether the named entry exists. Defaults to the directory itself."""
        return self._files.exists(self._locate(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in `subfolder`, or an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(subfolder))
        )

    def hidden_files(self) -> Iterator[str]:
        """Yield the URIs of non-empty files that Spark skips because of a hidden file or subdirectory name.

        Checksums and writer metadata are excluded. Hadoop evaluates the globs, so only matches are returned to Python.
        """
        if self._files.isFile(self._locate("")):
            root_status = self._files.getFileStatus(self._locate(""))
            entries = [root_status] if _is_hidden(root_status) else []
        else:
            patterns = ("*/" * depth for depth in count())
            dir_globs = takewhile(
                lambda dir_glob: self._matching(dir_glob + _CURRENT_DIR_PATTERN),
                patterns,
            )
            entries = (
                entry
                for dir_glob in dir_globs
                for entry in self._matching(f"{dir_glob}[_.]*")
            )
        for entry in entries:
            if not _METADATA_FILE_PATTERN.fullmatch(entry.getPath().getName()):
                yield from (
                    _uri(file) for file in self._files_in(entry) if file.getLen()
                )

    def empty_files(self) -> Iterator[tuple[str, int]]:
        """Yield the URI and modification time, in milliseconds, of each empty, non-hidden file."""
        for file in self._files_in(self._files.getFileStatus(self._locate(""))):
            if not file.getLen():
                yield _uri(file), file.getModificationTime()

    def mark(self, name: str) -> None:
        """Atomically create an empty marker file. Fails if the file already exists."""
        self._files.create(self._locate(name), False).close()

    def create(self, name: str, content: bytes) -> None:
        """Create a small file. Fails if the file already exists."""
        with closing(self._files.create(self._locate(name), False)) as file:
            file.write(content)

    def publish(self, name: str, new_name: str) -> None:
        """Move a completed file or directory to its final path. Fails if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._files.mkdirs(self._locate(new_name).getParent())
        if not self._files.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def _matching(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._locate(pattern)) or []

    def _files_in(self, entry) -> Iterator:
        """Yield `entry` if it is a file; otherwise yield its files recursively, skipping hidden children."""
        if entry.isFile():
            yield entry
        else:
            for child in filterfalse(
                _is_hidden, self._files.listStatus(entry.getPath())
            ):
                yield from self._files_in(child)

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def require_unused_path(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path already exists."""
    if Folder(spark, path).exists():
        raise FileExistsError(f"{path} already exists")


def _uri(entry) -> str:
    return entry.getPath().toUri().toString()


def _is_hidden(entry) -> bool:
    return entry.getPath().getName().startswith(("_", "."))
