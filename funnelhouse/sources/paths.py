"""Paths on whichever file system Spark is configured for."""

from pyspark.sql import SparkSession


class SharedPath:
    """A Hadoop path with the directory and marker-file operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._location}/{name}")

    def _resolve(self):
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path

    def absolute(self) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def uri(self) -> str:
        """Return the :meth:`absolute` path as a percent-encoded URI."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._resolve()
        return fs.isDirectory(path)

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted on JVM exit. Raise if the path already exists."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self._location)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def child_names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it is missing."""
        fs, path = self._resolve()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return [entry.getPath().getName() for entry in entries]

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match a Hadoop glob pattern."""
        fs, path = (self / pattern)._resolve()
        return [entry.getPath().toString() for entry in fs.globStatus(path) or []]

    def any_child(self) -> "SharedPath | None":
        """Return an arbitrary entry of this directory, or None if it is empty or missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return None
        entries = fs.listStatusIterator(path)
        return self / entries.next().getPath().getName() if entries.hasNext() else None

    def write_marker(self, text: str = "") -> None:
        """Atomically create a small marker file unless it already exists."""
        if self.exists():
            return
        temp_path = SharedPath(self._spark, f"{self._location}.draft")
        temp_path.write_text(text)
        fs, path = self._resolve()
        if not fs.rename(temp_path._resolve()[1], path):
            raise OSError(f"Could not create {self._location}")

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        fs, path = self._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
