"""Basic file operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory on the Hadoop file system resolved from its path. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._fs = self._hadoop_path().getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI in the format Spark uses for `_metadata.file_path`."""
        return (
            self._fs.makeQualified(self._hadoop_path())
            .toUri()
            .toString()
            .replace(":///", ":/")
        )

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path())

    def has(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(name))

    def names(self) -> list[str]:
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path())
        ]

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._hadoop_path(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"_{name}.draft"
        stream = self._fs.create(self._hadoop_path(temp_name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._hadoop_path(name), self._hadoop_path(new_name)):
            raise OSError(f"could not rename {self.child(name)} to {new_name}")

    def create(self) -> None:
        self._fs.mkdirs(self._hadoop_path())

    def create_temporary(self, name: str) -> str:
        """Create a new subdirectory that is deleted when the application exits."""
        if self.has(name):
            raise FileExistsError(self.child(name))
        self._fs.mkdirs(self._hadoop_path(name))
        self._fs.deleteOnExit(self._hadoop_path(name))
        return self.child(name)

    def remove(self, name: str) -> None:
        """Delete a file or subdirectory. Use only on paths the caller created in this run."""
        self._fs.delete(self._hadoop_path(name), True)

    def _hadoop_path(self, name: str = ""):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.child(name))
