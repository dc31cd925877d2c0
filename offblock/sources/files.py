"""File operations missing from Spark's DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._system = self._path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def numbered(self, directory: str, prefix: str) -> list[int]:
        """Return the numeric suffixes of the entries named ``<prefix><number>``."""
        paths = self._hadoop.FileUtil.stat2Paths(
            self._system.listStatus(self._path(directory))
        )
        # Fetch all names in one Py4J call, since a JVM round trip costs more than listing an entry.
        listing = self._gateway.jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return [
            int(number)
            for number in re.findall(rf"/{re.escape(prefix)}(\d+)(?:,|}}$)", listing)
        ]

    def matches(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern."""
        return bool(self._system.globStatus(self._path(pattern)))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new text file. Fails if the file already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def claim(self, source: str, target: str) -> bool:
        """Rename a non-empty directory to ``target`` unless it exists. Only one concurrent caller succeeds and gets True."""
        if self.exists(target):
            return False
        claim_name = f"_claim-{uuid.uuid4().hex}"
        claim_path = f"{source.rpartition('/')[0]}/{claim_name}"
        nested_path = f"{target}/{claim_name}"
        self._rename(source, claim_path)
        self._rename(claim_path, target)
        # If another writer won the race, the rename nested our directory in theirs, where its "_" prefix hides it from Spark.
        if lost_race := self.exists(nested_path):
            self._rename(nested_path, source)
        return not lost_race

    def _rename(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"can't rename {source} to {target}")

    def publish_file(self, source: str, target: str) -> None:
        """Rename the file ``source`` to ``target``, overwriting any existing file."""
        if self._system.isDirectory(self._path(target)):
            raise IsADirectoryError(f"{target} is a folder, not a file")
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        file_context.rename(
            self._path(self.absolute(source)),
            self._path(self.absolute(target)),
            options,
        )

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a directory in ``parent`` that is deleted when the application exits."""
        temp_dir = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(temp_dir))
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir

    def remove_temporary_folder(self, temp_dir: str) -> None:
        """Delete a directory created by ``make_temporary_folder`` in this application. No-op for any other path."""
        if self._system.cancelDeleteOnExit(self._path(temp_dir)):
            self._system.delete(self._path(temp_dir), True)

    @contextmanager
    def staging_folder(self, beside: str) -> Iterator[str]:
        """Yield a staging directory that is a sibling of the path ``beside``, and delete it when the context exits."""
        staging_dir = self.make_temporary_folder(
            self.absolute(beside).rpartition("/")[0], "_staging"
        )
        try:
            yield staging_dir
        finally:
            self.remove_temporary_folder(staging_dir)
