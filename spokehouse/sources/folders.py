"""File utilities for any file system that Spark supports. This module never deletes files."""

from __future__ import annotations

import json
import re
import uuid
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

# Reader options that skip checksums. Hadoop's default local file system fails when it looks up
# the checksum of a file whose name contains a colon.
COLON_SAFE_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

_URI_PATTERN = re.compile(
    r"(?P<scheme>[\w+.-]+):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.DOTALL
)


def resolve_arrow_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a shared mount, HDFS or object store location to a PyArrow file system and path.

    Hadoop paths are unescaped and use ``s3a`` for S3; Arrow expects percent-encoding and ``s3``.
    """
    parts = _URI_PATTERN.fullmatch(location)
    scheme = "s3" if parts["scheme"] == "s3a" else parts["scheme"]
    return fs.FileSystem.from_uri(
        f"{scheme}://{parts['authority'] or ''}{quote(parts['path'])}"
    )


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so that readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A Hadoop file system directory that may not exist yet. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def _locate(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return (
            self._files.globStatus(
                self._path_class(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )

    def _name(self, status) -> str:
        return status.getPath().toString()[len(self.path) + 1 :]

    def names(self, pattern: str = "*") -> list[str]:
        """List the names matching a glob pattern, in sorted order."""
        return [self._name(status) for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or ``None`` if none match."""
        matches = self._matches(pattern)
        return self._name(matches[-1]) if matches else None

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path_class(self.path))

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically; raise ``FileExistsError`` if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory; raise ``FileExistsError`` if the target already exists."""
        target = self._locate(new_name)
        if self._files.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._locate(name), target):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.path}.")


class Journal:
    """An append-only log of versioned JSON documents in a directory.

    Uses optimistic concurrency: if two writers try to commit the same next version, one fails.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def latest(self) -> int:
        """Return the latest version number, or 0 if the journal is empty."""
        name = self._folder.last_name("*.json")
        return int(name.removesuffix(".json")) if name else 0

    def read(self, version: int) -> dict:
        """Read the document for ``version``."""
        return json.loads(self._folder.read_text(f"{version:010}.json"))

    def add(self, version: int, document: dict) -> None:
        """Write a document as ``version``, which must not already exist."""
        self._folder.create(
            f"{version:010}.json", json.dumps(document, indent=1).encode()
        )
