"""Directory operations using the Hadoop FileSystem API, so paths and credentials resolve as they do in Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_created_by_this_run: set[str] = set()


class Folder:
    """A directory on any filesystem Spark can access. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._hadoop_path(str(path))
        self._system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._system.makeQualified(jvm_path).toString()

    @property
    def uri(self) -> str:
        """The path as a percent-encoded URI, for tools other than Spark."""
        return self._locate().toUri().toASCIIString()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._locate(name))
        )

    def size_in_bytes(self, name: str = "") -> int:
        return self._system.getContentSummary(self._locate(name)).getLength()

    def read_line(self, name: str) -> str:
        """Read the first line of an ASCII file."""
        stream = self._system.open(self._locate(name))
        try:
            return stream.readLine()
        finally:
            stream.close()

    def publish_line(self, name: str, line: str) -> None:
        """Atomically create a single-line ASCII file. Raises FileExistsError if it already exists."""
        temp_name = f".{uuid.uuid4().hex}"
        stream = self._system.create(self._locate(temp_name), False)
        try:
            stream.write(f"{line}\n".encode("ascii"))
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. Raises FileExistsError if the target already exists."""
        target = self._locate(new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._locate(name), target
        ):
            error_type = FileExistsError if self._system.exists(target) else OSError
            raise error_type(
                f"cannot move {self.child(name)} to {self.child(new_name)}"
            )

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._locate())

    def new_child(self, prefix: str) -> str:
        """Generate a unique subdirectory name starting with `prefix` and register it so this run can `discard` it."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        _created_by_this_run.add(self.child(name))
        return name

    def discard(self) -> None:
        """Delete the directory, but only if this process registered it through `new_child`."""
        if self.path in _created_by_this_run:
            self._system.delete(self._locate(), True)
            _created_by_this_run.discard(self.path)

    def _locate(self, name: str = ""):
        return self._hadoop_path(self.child(name))
