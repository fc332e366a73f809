"""Manage metadata files on any Hadoop-compatible file system: local, HDFS or an object store."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._root = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._root)

    def create_temporary(self) -> None:
        """Create the directory, which must not exist, and delete it when the application exits."""
        if self._fs.exists(self._root):
            raise FileExistsError(self._root.toString())
        self.create()
        self._fs.deleteOnExit(self._root)

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self._fs.exists(self._root):
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(self._root))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def holds(self, name: str) -> bool:
        """Return whether the named entry exists, including hidden entries."""
        return self._fs.exists(self._entry(name))

    def size(self, name: str) -> int:
        """Return the recursive size of an entry, in bytes."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def modified(self, name: str) -> int:
        """Return the modification time of an entry, in epoch milliseconds."""
        return self._fs.getFileStatus(self._entry(name)).getModificationTime()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a staging file and renaming it."""
        staging_name = f"_draft-{uuid4().hex}"
        stream = self._fs.create(self._entry(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(staging_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the target already exists."""
        target = self._entry(new_name)
        if self._fs.exists(target):
            raise FileExistsError(target.toString())
        if not self._fs.rename(self._entry(name), target):
            raise OSError(f"could not rename {name} to {target.toString()}")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Only pass names the caller generated and wrote this run."""
        self._fs.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._root.suffix(f"/{name}")
