"""Atomic writes on any file system that Spark supports."""

import json
import posixpath
import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession

_DATA_DIR = "data"
_COMMIT_MARKER = "_COMMITTED"
_NOTE = "_NOTE.json"


def resolve_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as Spark's readers and writers would resolve it."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(fs_path)
        .toString()
    )


class CommitFolder:
    """A directory of named parts, each visible only after it is committed.

    Each attempt writes to its own directory and then creates an empty commit marker there.
    Nothing is renamed, overwritten or deleted, so a job can safely stop at any point, readers never
    see partial writes, and object stores need no special handling. Assumes one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def parts(self) -> dict[str, str]:
        """Return a mapping of committed part names to data directories, sorted by name."""
        markers = self._files.globStatus(
            self._hadoop_path(f"{self.path}/*/{_COMMIT_MARKER}")
        )
        attempts = sorted(marker.getPath().getParent().getName() for marker in markers)
        return {
            name.rpartition(".")[0]: f"{self.path}/{name}/{_DATA_DIR}"
            for name in attempts
        }

    def commit(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Commit a part and return its data directory.

        `write_fn` is called with a new directory, unless the part is already committed.
        """
        if committed_dir := self.parts().get(name):
            return committed_dir
        attempt_dir = f"{self.path}/{name}.{uuid.uuid4().hex[:12]}"
        write_fn(f"{attempt_dir}/{_DATA_DIR}")
        self._files.create(self._hadoop_path(f"{attempt_dir}/{_COMMIT_MARKER}")).close()
        return f"{attempt_dir}/{_DATA_DIR}"

    def replace(self, write_fn: Callable[[str], object]) -> str:
        """Commit the next version and return its data directory."""
        last_version = max(
            (int(name.removeprefix("version-")) for name in self.parts()), default=-1
        )
        return self.commit(f"version-{last_version + 1:08d}", write_fn)

    def write_note(self, directory: str, metadata: dict) -> None:
        """Write a JSON metadata sidecar for an in-progress part. Data readers ignore the file."""
        stream = self._files.create(self._hadoop_path(f"{directory}/{_NOTE}"))
        with closing(stream):
            stream.write(json.dumps(metadata).encode())

    def read_note(self, directory: str) -> dict:
        """Read the metadata that `write_note` stored with a part."""
        with closing(
            self._files.open(self._hadoop_path(f"{directory}/{_NOTE}"))
        ) as stream:
            return json.loads(stream.readAllBytes())

    def current(self) -> str:
        """Return the data directory of the latest committed version."""
        versions = list(self.parts().values())
        if not versions:
            raise FileNotFoundError(f"nothing has been committed in {self.path}")
        return versions[-1]

    def superseded(self) -> list[str]:
        """List the directories of previous versions, for a retention policy to expire.

        Each directory contains both the data and its commit marker.
        """
        return [posixpath.dirname(data_dir) for data_dir in self.parts().values()][:-1]
