"""Folder access through the Hadoop FileSystem API, to support paths on any shared storage."""

from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

COMMIT_MARKER = "_SUCCESS"


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or folder with this name."""
    return name.startswith(("_", "."))


@dataclass(frozen=True)
class Folder:
    """A path on a file system accessible to the Spark session."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _store(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._store.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._store.isFile(self._path)

    def is_committed(self) -> bool:
        """Return whether the folder contains the commit marker of a finished Spark write."""
        return (self / COMMIT_MARKER).exists()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        return (
            self._relative(self._store.listStatus(self._path), depth=1)
            if self.exists()
            else []
        )

    def committed_names(self) -> list[str]:
        """Return the sorted names of subfolders that contain a commit marker."""
        markers = self._store.globStatus((self / "*" / COMMIT_MARKER)._path)
        return sorted(
            marker.partition("/")[0] for marker in self._relative(markers, depth=2)
        )

    def _relative(self, statuses, depth: int) -> list[str]:
        """Return sorted relative paths made of the last ``depth`` components of each entry."""
        if not statuses:
            return []
        # Fetch all paths as a single string: one Py4J call per entry would take seconds.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        paths_str = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        parent = paths[0].toString().rsplit("/", depth)[0]
        return sorted(f",{paths_str[1:-1]}".split(f",{parent}/")[1:])

    def any_data_file(self) -> "Folder | None":
        """Return the first non-hidden entry in the folder, if any."""
        return next((self / name for name in self.names() if not is_hidden(name)), None)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._store.getFileStatus(self._path).getLen()

    def read_text(self) -> str:
        """Read a small text file."""
        with closing(self._store.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file."""
        with closing(self._store.create(self._path)) as stream:
            stream.write(bytearray(text.encode()))

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._store.mkdirs(self._path)

    def create_temporary(self) -> None:
        """Create a new folder that is deleted when the Spark application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._store.deleteOnExit(self._path)
