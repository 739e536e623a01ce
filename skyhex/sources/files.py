"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Looking up the fully qualified class name takes one JVM call instead of one per package.
_PATH_CLASS = "org.apache.hadoop.fs.Path"


def plain_location(uri: str) -> str:
    """Normalise a URI for comparison, since scans and listings format paths differently."""
    while (decoded := unquote(uri)) != uri:
        uri = decoded
    return re.sub(":/+", ":/", uri, count=1)


class HadoopFileSystem:
    """Wrapper around a session's Hadoop file systems, which are resolved from each path."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = getattr(spark._jvm, _PATH_CLASS)
        self._configuration = spark._jsc.hadoopConfiguration()

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, which resolves identically in every process."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's sorted, non-hidden entry names, or ``[]`` if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def under(self, path: str) -> list[str]:
        """Recursively list non-hidden files under ``path``, or just ``path`` if it is a file."""
        if self.is_file(path):
            return [path]
        return [
            file_path
            for name in self.names_in(path)
            for file_path in self.under(f"{path}/{name}")
        ]

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path_class(
            hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            fs.delete(temp_path, False)
            raise FileExistsError(path)

    def _locate(self, path: str) -> tuple:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
