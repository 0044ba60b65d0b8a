"""File and folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path or Hadoop-compatible URI, with file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def qualified_uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's entries, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.isDirectory(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def move_to(self, target: Location) -> None:
        """Rename this file or folder to ``target``, which must not exist yet."""
        file_system, path = self._resolve()
        _, target_path = target._resolve()
        if file_system.exists(target_path):
            raise FileExistsError(target.uri)
        file_system.mkdirs(target_path.getParent())
        if not file_system.rename(path, target_path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small file."""
        file_system, path = self._resolve()
        stream = file_system.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_folder_until_exit(self, prefix: str) -> Location:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = TempFolder(self, prefix)
        file_system, path = folder._resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return folder

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class TempFolder(Location):
    """A temporary subfolder with a unique name, so it can be deleted without affecting existing data."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.uri}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        file_system, path = self._resolve()
        file_system.delete(path, True)
