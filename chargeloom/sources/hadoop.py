"""Hadoop FileSystem operations that PySpark does not expose."""

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class HadoopPath:
    """A path on any Hadoop-compatible file system available to the session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = jvm_class(spark, "org.apache.hadoop.fs.Path")
        jvm_path = self._path_class(path)
        self._file_system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(jvm_path)

    def __str__(self) -> str:
        return self._path.toString()

    def without_scheme(self) -> str:
        """Return the absolute path without the scheme and host."""
        return self._path.toUri().getPath()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._file_system.getFileStatus(self._path).isFile()

    def child_names(self) -> list[str]:
        """Return the sorted names in this folder, or an empty list if it does not exist."""
        children = self._file_system.listStatus(self._path) if self.exists() else []
        return sorted(child.getPath().getName() for child in children)

    def create_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._path)

    def rename_to(self, destination: "HadoopPath") -> None:
        """Rename this file or folder to ``destination``, which must not already exist."""
        if not self._file_system.rename(self._path, destination._path):
            raise OSError(f"Could not rename {self} to {destination}.")

    def create_child(self, name: str) -> None:
        """Create an empty file in this folder, failing if it already exists."""
        self._file_system.create(self._path_class(self._path, name), False).close()


def jvm_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a class in the session's JVM by its fully qualified name."""
    return getattr(spark._jvm, name)
