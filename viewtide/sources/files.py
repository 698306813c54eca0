"""Hadoop file system operations that Spark's readers and writers do not provide."""

import codecs
import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. Its methods never delete or overwrite."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._hadoop_path(self.path)).toString()

    def child(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._system.exists(self._entry(name))

    def is_folder(self, name: str) -> bool:
        return self._system.getFileStatus(self._entry(name)).isDirectory()

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
        if not self.has(subfolder):
            return []
        entries = self._system.listStatus(self._entry(subfolder))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, name: str = ".") -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._entry(name)).getLength()

    def extent(self, name: str) -> int:
        """Return an entry's byte count plus its file count, so that even empty files increase it."""
        summary = self._system.getContentSummary(self._entry(name))
        return summary.getLength() + summary.getFileCount()

    def first_byte(self, name: str) -> bytes:
        """Return a file's first byte after any BOM and whitespace, or ``b""`` if there is none."""
        stream = self._system.open(self._entry(name))
        try:
            while chunk := bytes(stream.readNBytes(4096)):
                if content := chunk.removeprefix(codecs.BOM_UTF8).lstrip():
                    return content[:1]
            return b""
        finally:
            stream.close()

    def make_folder(self, name: str) -> None:
        self._system.mkdirs(self._entry(name))

    def rename(self, src: str, dst: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the destination exists."""
        if self.has(dst):
            raise FileExistsError(self.child(dst))
        self._system.mkdirs(self._entry(dst).getParent())
        if not self._system.rename(self._entry(src), self._entry(dst)):
            raise OSError(f"Could not rename {self.child(src)} to {self.child(dst)}")

    def read_json(self, name: str) -> dict:
        stream = self._system.open(self._entry(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Atomically create a single-line JSON file by writing a temporary file and renaming it."""
        temp_name = f"_{uuid.uuid4().hex}.tmp"
        stream = self._system.create(self._entry(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _entry(self, name: str):
        return self._hadoop_path(self.child(name))


class ScratchFolder(Folder):
    """A temporary folder with a unique generated name. The only folder type that can be deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._hadoop_path(self.path), True)
