"""Utilities for paths and small JSON documents on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

# Marker file that Spark creates in the output folder after a successful write.
COMMIT_MARKER = "_SUCCESS"

# Unique subfolder names generated by this process. Only these subfolders are ever deleted.
_GENERATED_NAMES: set[str] = set()


def generate_folder_name(prefix: str) -> str:
    """Generate a unique subfolder name and register it as owned by this process."""
    _GENERATED_NAMES.add(name := f"{prefix}-{uuid.uuid4().hex}")
    return name


def join(base_path: str, *names: str) -> str:
    """Join path components onto ``base_path``, which may be a URI."""
    return "/".join([base_path.rstrip("/"), *names])


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._gateway = spark.sparkContext._gateway
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._system = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self) -> str:
        """Return the folder's fully qualified URI."""
        return self._system.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return self._system.exists(self._child(name))

    def size_of(self, name: str) -> int:
        """Return the total size of a file or subfolder in bytes."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def data_files(self) -> list[str]:
        """Return the sorted names of non-empty files, excluding hidden and metadata files."""
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._root)
            if status.getLen()
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def can_concatenate(self) -> bool:
        """Return whether the file system supports native file concatenation."""
        return self._unchecked().hasPathCapability(
            self._root, "fs.capability.paths.concat"
        )

    def append_files_to(self, target: str) -> None:
        """Concatenate the folder's data files onto the relative path ``target``. This may delete the source files."""
        names = ["_first", *self.data_files()]
        concat_path = self._child("_joined")
        sources = self._gateway.new_array(self._hadoop_path, len(names))
        for i, name in enumerate(names):
            sources[i] = self._child(name)
        self.rename(target, "_first")
        self._unchecked().createNewFile(concat_path)
        self._unchecked().concat(concat_path, sources)
        self.rename("_joined", target)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder."""
        if not self._system.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {join(self.path, name)}")

    def create_empty(self, name: str) -> None:
        """Create an empty file."""
        self._system.createNewFile(self._child(name))

    def read_json(self, name: str) -> Any:
        """Read and parse the JSON file ``name``."""
        stream = self._system.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, document: Any) -> None:
        """Create a new JSON file atomically by renaming a temporary file, so readers never see a partial write."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(
                f"another writer created {join(self.path, name)} first"
            )

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = generate_folder_name(prefix)
        temp_path = self._child(name)
        self._system.mkdirs(temp_path)
        self._system.deleteOnExit(temp_path)
        return join(self.path, name)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        temp_path = self.make_temporary(prefix)
        try:
            yield temp_path
        finally:
            self.remove_own(temp_path.rpartition("/")[2])

    def remove_own(self, name: str) -> None:
        """Delete a subfolder only if this process named it with :func:`generate_folder_name`."""
        if name in _GENERATED_NAMES:
            _GENERATED_NAMES.remove(name)
            self._system.delete(self._child(name), True)
            self._system.cancelDeleteOnExit(self._child(name))

    def _unchecked(self):
        """Return the file system, bypassing Hadoop's checksum wrapper for local paths."""
        return (
            self._system.getRawFileSystem()
            if self._system.getUri().getScheme() == "file"
            else self._system
        )

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)
