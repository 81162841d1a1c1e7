"""Access to small metadata files on any file system available to the Spark session."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. Driver-side only."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self.path = path
        self._fs = self._at("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, in the form Spark reports for scanned files."""
        return self._fs.makeQualified(self._at("")).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._fs.exists(self._at(name))

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._fs.mkdirs(self._at(name))

    def names(self, name: str) -> list[str]:
        """Return a subdirectory's sorted entry names, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(name))
        )

    def move(self, source: str, target: str) -> None:
        """Rename a file or subdirectory, failing if ``target`` already exists."""
        if self.has(target) or not self._fs.rename(self._at(source), self._at(target)):
            raise FileExistsError(f"cannot move {source} to {target} in {self.path}")

    def read_bytes(self, name: str) -> bytes:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())
