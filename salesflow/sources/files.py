"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the file system containing ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which does not depend on the working directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, directory: str, prefix: str = "") -> list[str]:
        """Return the sorted names of the directory entries that start with ``prefix``."""
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if name.startswith(prefix))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(f"{target} exists; is another job writing there?")
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, directory: str) -> None:
        """Delete a directory recursively."""
        self._system.delete(self._path(directory), True)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_temporary_folder(self, parent: str, name: str) -> str:
        """Create a new directory under ``parent`` that is deleted when the application exits."""
        temp_dir = f"{parent.rstrip('/')}/{name}"
        if self.exists(temp_dir):
            raise FileExistsError(temp_dir)
        self.make_folder(temp_dir)
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir
