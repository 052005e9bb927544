"""File utilities and versioned directories for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from itertools import islice

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

_COMMIT_MARKER = "_PUBLISHED"
_BASE_VERSIONS_FILE = "_BUILDS_ON"


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file. The path must exist."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    file_system, hadoop_path = locate(spark, path)
    file_system.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small file with ``text``, creating parent directories as needed."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.create(hadoop_path)) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return ``None`` if it does not exist."""
    file_system, hadoop_path = locate(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> int | None:
    """Hash the path, size and mtime of all files under ``paths`` without reading their contents."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = locate(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


@dataclass(frozen=True)
class Version:
    """A committed subdirectory of a ``VersionedFolder``."""

    number: int
    path: str


@dataclass(frozen=True)
class VersionedFolder:
    """A directory of numbered versions that become visible to readers only once committed.

    Each attempt writes to a unique subdirectory and adds a commit marker last, so partial writes
    are never visible. No step relies on renames, which object stores do not support.
    """

    spark: SparkSession
    path: str
    _written: set[str] = field(default_factory=set, init=False)

    def publish(
        self,
        number: int,
        write_fn: Callable[[str], None],
        base_versions: Iterable[str] = (),
    ) -> Version:
        """Write a new version with ``write_fn`` and commit it on success.

        ``base_versions`` names the earlier version directories needed to read this version.
        """
        version_dir = f"{self.path}/{number:010d}-{uuid.uuid4().hex[:12]}"
        write_fn(version_dir)
        self._written.add(version_dir)
        if base_names := sorted(base_versions):
            write_text(
                self.spark,
                f"{version_dir}/{_BASE_VERSIONS_FILE}",
                json.dumps(base_names),
            )
        touch(self.spark, f"{version_dir}/{_COMMIT_MARKER}")
        return Version(number, version_dir)

    def newest_first(self, before: int | None = None) -> Iterator[Version]:
        """Yield one committed version per number below ``before``, newest first."""
        for name in reversed(list_child_names(self.spark, self.path)):
            number = name.partition("-")[0]
            if not number.isdigit() or (before is not None and int(number) >= before):
                continue
            if exists(self.spark, f"{self.path}/{name}/{_COMMIT_MARKER}"):
                before = int(number)
                yield Version(before, f"{self.path}/{name}")

    def current(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.newest_first(), None)

    def replace(self, write_fn: Callable[[str], None]) -> Version:
        """Write and commit the next version."""
        current = self.current()
        return self.publish(current.number + 1 if current else 0, write_fn)

    def expired(self) -> list[str]:
        """Return the directories that a retention job may delete.

        The latest two versions and their base versions are retained for in-flight readers and
        for streams that need to replay their last micro-batch.
        """
        retained = list(islice(self.newest_first(), 2))
        base_manifests = (
            read_text(self.spark, f"{version.path}/{_BASE_VERSIONS_FILE}") or "[]"
            for version in retained
        )
        referenced = {
            name for manifest in base_manifests for name in json.loads(manifest)
        }
        cutoff = f"{retained[1].number:010d}" if len(retained) > 1 else ""
        candidates = (
            name
            for name in list_child_names(self.spark, self.path)
            if "0" <= name < cutoff
        )
        return [f"{self.path}/{name}" for name in candidates if name not in referenced]

    def prune_own(self) -> None:
        """Delete expired directories written by this instance, leaving those from other runs."""
        for version_dir in self._written.intersection(self.expired()):
            file_system, hadoop_path = locate(self.spark, version_dir)
            file_system.delete(hadoop_path, True)
            self._written.remove(version_dir)
