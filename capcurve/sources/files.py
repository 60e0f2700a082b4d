"""Small-file I/O, folder listings and moves on any file system that Spark can write to."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark import SparkContext
from pyspark.sql import SparkSession

from capcurve.errors import WriteConflictError

_CONCAT_CAPABILITY = "fs.capability.paths.concat"


@dataclass(frozen=True)
class Location:
    """A file or folder, accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def names(self) -> list[str]:
        """List the folder's entries in sorted order, excluding hidden entries and marker files."""
        fs, path = self.hadoop()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, path = self.hadoop()
        return fs.getContentSummary(path).getLength()

    def read_json(self, name: str) -> Any:
        fs, path = (self / name).hadoop()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, document: Any) -> None:
        """Atomically create a JSON file in this folder. Fails if the file already exists."""
        temp_file = self / f"_{uuid.uuid4().hex}"
        temp_file.create_text(json.dumps(document, indent=2, default=str))
        temp_file.move_to(self / name)

    def create_text(self, text: str) -> None:
        """Create this file with the given text. Fails if the file already exists."""
        fs, path = self.hadoop()
        with closing(fs.create(path, False)) as stream:
            stream.write(text.encode())

    def create_from(self, parts: Sequence["Location"]) -> None:
        """Create this file by concatenating part files from one folder. The parts may be deleted in the process.

        File systems with native concat, such as HDFS, copy no data. Otherwise the parts stream through a small buffer.
        """
        fs, path = self.hadoop()
        source_fs, first_path = parts[0].hadoop()
        if source_fs.getUri() == fs.getUri() and fs.hasPathCapability(
            first_path, _CONCAT_CAPABILITY
        ):
            context = self.spark.sparkContext
            part_paths = context._gateway.new_array(
                _get_hadoop_handles(context)[0], len(parts)
            )
            for i, part in enumerate(parts):
                part_paths[i] = part.hadoop()[1]
            # Some file systems append to the target and others replace it, so start with an empty file.
            concat_file = Location(self.spark, f"{parts[0].path}-joined")
            concat_file.create_text("")
            fs.concat(concat_file.hadoop()[1], part_paths)
            concat_file.move_to(self)
            return
        with closing(fs.create(path, False)) as output_stream:
            for part in parts:
                with closing(source_fs.open(part.hadoop()[1])) as input_stream:
                    input_stream.transferTo(output_stream)

    def move_to(self, target: "Location") -> None:
        """Move this file or folder within the same file system. Fails if the target already exists."""
        (fs, source), (_, destination) = self.hadoop(), target.hadoop()
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(source, destination):
            raise WriteConflictError(f"{target.path} was written by another job")

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path_class, hadoop_conf = _get_hadoop_handles(self.spark.sparkContext)
        path = path_class(self.path)
        return path.getFileSystem(hadoop_conf), path


@dataclass(frozen=True)
class VersionedDocument:
    """A small JSON document, updated atomically by writing each version to a new numbered file."""

    folder: Location

    def latest(self) -> tuple[int, dict]:
        """Return the latest version number and content, or ``(0, {})`` if no version exists."""

        def is_missing(candidate_version: int) -> bool:
            return not (self.folder / _version_file_name(candidate_version)).exists()

        # Versions are contiguous from 1, so use exponential search. Streaming creates too many to list on every read.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return version, (
            self.folder.read_json(_version_file_name(version)) if version else {}
        )

    def advance(self, version: int, content: dict) -> None:
        """Commit ``content`` as ``version + 1``. Fails if another writer has already committed that version."""
        self.folder.create_json(_version_file_name(version + 1), content)

    def update(self, changes: dict) -> None:
        version, content = self.latest()
        if content | changes != content:
            self.advance(version, content | changes)


# Cached because resolving a class takes one JVM call for each part of its qualified name.
@cache
def _get_hadoop_handles(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"
