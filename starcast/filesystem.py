"""Directory operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

_BYTES_PER_CALL = 2**23


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self._files.exists(self._root):
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        ]

    def contains(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._root, name))

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._hadoop_path(self._root, name), False).close()

    def read(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, chunks: Iterable[bytes]) -> None:
        """Write a file atomically via a temporary file, so readers never see a partial write."""
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        temp_path, final_path = (
            self._hadoop_path(self._root, name + suffix) for suffix in (".draft", "")
        )
        stream = self._files.create(temp_path, True)
        try:
            for chunk in chunks:
                for start in range(0, len(chunk), _BYTES_PER_CALL):
                    stream.write(chunk[start : start + _BYTES_PER_CALL])
        finally:
            stream.close()
        options = self._spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        context = hadoop_fs.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(temp_path, final_path, options)

    def hidden_entries(self) -> list[str]:
        """Recursively list entries whose names start with ``_`` or ``.``, excluding empty files."""
        files = (
            entry.getPath() for entry in self._matches(self.path) if entry.isFile()
        )
        hidden_paths = [file.toString() for file in files if file.getName()[0] in "_."]
        pattern = self.path
        while self._matches(f"{pattern}/*"):
            hidden = self._matches(f"{pattern}/[_.]*")
            non_empty = (
                entry for entry in hidden if entry.getLen() or entry.isDirectory()
            )
            hidden_paths += [entry.getPath().toString() for entry in non_empty]
            pattern += "/*"
        return hidden_paths

    def remove(self) -> None:
        self._files.delete(self._root, True)

    def _matches(self, pattern: str) -> list:
        return self._files.globStatus(self._hadoop_path(pattern)) or []
