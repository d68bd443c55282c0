"""Hadoop FileSystem API helpers for any file system that Spark can write to."""

import re
import uuid

from pyspark.sql import SparkSession

# By default, the file stream source ignores files modified more than a week before the newest
# one, such as late-arriving files whose timestamps were preserved by `mv` or `rsync -a`.
UNLIMITED_FILE_AGE = "36500d"


class Folder:
    """A handle to a folder that may not exist yet. No method deletes or overwrites a file."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(path)
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._files.makeQualified(root)
        self._path = self._root.toString()

    @property
    def uri(self) -> str:
        """The folder's fully qualified, percent-encoded URI."""
        return self._root.toUri().toASCIIString()

    @property
    def arrow_uri(self) -> str:
        """The folder's PyArrow-compatible URI, for use on executors."""
        return re.sub("^s3a:", "s3:", self.uri)

    def path(self, name: str) -> str:
        """Return the full path of an entry, for use with Spark readers and writers."""
        return f"{self._path}/{name}"

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._root)

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._entry(name))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._matches(pattern))

    def paths(self, pattern: str) -> list[str]:
        """Return the full paths of the entries that match a glob pattern."""
        return [match.getPath().toString() for match in self._matches(pattern)]

    def usage(self, name: str) -> tuple[int, int]:
        """Return the file count and total size in bytes under an entry."""
        summary = self._files.getContentSummary(self._entry(name))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._entry(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raise `FileExistsError` if the target already exists."""
        target = self._entry(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target):
            raise FileExistsError(self.path(new_name))
        if not self._files.rename(self._entry(name), target):
            raise OSError(f"Could not rename {self.path(name)} to {new_name}")

    def _matches(self, pattern: str):
        return self._files.globStatus(self._entry(pattern)) or []

    def _entry(self, name: str):
        return self._path_class(self.path(name))
