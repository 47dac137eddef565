"""Small-file I/O and versioned output directories on any Hadoop-compatible file system.

Outputs are never overwritten in place. Each run writes a new numbered directory and commits it
by adding a marker to ``_commits``, which readers use to resolve versions. A partial run is
therefore invisible to readers, and a job can safely read the table it replaces. Markers are
looked up by version number rather than listed, so they must be kept when old versions are deleted.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from cohortwatch.errors import MissingArtifactError, SizeLimitError, StoreError

SMALL_FILE_BYTES = 256 << 20


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so the path resolves identically in every process."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def change_extension(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Change the extension of matching files in a directory from ``old`` to ``new``."""
    for name in list_names(spark, folder):
        if name.endswith(old):
            fs, source = _resolve_hadoop_path(spark, f"{folder}/{name}")
            _, target = _resolve_hadoop_path(
                spark, f"{folder}/{name.removesuffix(old)}{new}"
            )
            if not fs.rename(source, target):
                raise StoreError(f"{folder}/{name} could not be renamed")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str, limit: int = SMALL_FILE_BYTES) -> bytes:
    """Read a file as bytes, raising ``SizeLimitError`` if it exceeds ``limit`` bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.getFileStatus(hadoop_path).getLen() > limit:
        raise SizeLimitError(f"{path} has more than {limit} bytes")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    return read_bytes(spark, path).decode()


def require_artifacts(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Raise ``MissingArtifactError`` listing any of ``names`` missing from the directory."""
    missing = [name for name in names if not exists(spark, f"{folder}/{name}")]
    if missing:
        raise MissingArtifactError(folder, missing)


class Version(NamedTuple):
    """A committed version: its 1-based number, path and integer commit metadata (``note``)."""

    number: int
    path: str
    note: dict[str, int]


class VersionedFolder:
    """A directory of sequentially committed versions. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.root = root.rstrip("/")
        self._known: dict[int, Version] = {}
        self._count = 0

    def count(self) -> int:
        """Return the number of commits, using exponential search from the last known count."""
        step = 1
        while self._version(self._count + step):
            self._count, step = self._count + step, 2 * step
        while step := step // 2:
            if self._version(self._count + step):
                self._count += step
        return self._count

    def newest_first(self) -> Iterator[Version]:
        """Iterate lazily over the committed versions, newest first."""
        return map(self._version, range(self.count(), 0, -1))

    def versions(self) -> list[str]:
        """Return the paths of all committed versions, oldest first."""
        return [version.path for version in self.newest_first()][::-1]

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        for version in self.newest_first():
            return version.path
        raise MissingArtifactError(self.root, ["a completed run"])

    def draft(self, kind: str) -> str:
        """Return a unique staging path for the next version; readers ignore it until committed."""
        return f"{self.root}/{self.count() + 1:08d}-{uuid.uuid4().hex[:8]}-{kind}"

    def commit(
        self, staging_path: str, metadata: Mapping[str, int] | None = None
    ) -> None:
        """Publish a draft, unless another writer has published since it was begun."""
        name = staging_path.rpartition("/")[2]
        number = self.count() + 1
        if not name.startswith(f"{number:08d}-"):
            raise StoreError(f"another writer changed {self.root}; run the job again")
        # The marker is an empty file with all data encoded in its name, so the commit is atomic.
        marker = ",".join(
            [name, *(f"{key}={value}" for key, value in (metadata or {}).items())]
        )
        write_text(self._spark, f"{self._marker_folder(number)}/{marker}", "")

    @contextmanager
    def new_version(self, kind: str = "run") -> Iterator[str]:
        """Yield a staging path and commit it if the block exits without an error."""
        staging_path = self.draft(kind)
        yield staging_path
        self.commit(staging_path)

    def _marker_folder(self, number: int) -> str:
        return f"{self.root}/_commits/{number:08d}"

    def _version(self, number: int) -> Version | None:
        if number not in self._known:
            for marker in list_names(self._spark, self._marker_folder(number))[:1]:
                name, *pairs = marker.split(",")
                metadata = {
                    key: int(value)
                    for key, value in (pair.split("=") for pair in pairs)
                }
                self._known[number] = Version(number, f"{self.root}/{name}", metadata)
        return self._known.get(number)
