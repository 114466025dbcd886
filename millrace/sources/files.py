"""File utilities for any Hadoop-compatible file system (local, HDFS, object store)."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve_path(spark: SparkSession, location: str):
    path = _jvm_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location exists and is a file."""
    fs, path = _resolve_path(spark, location)
    return fs.isFile(path)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under a location."""
    fs, path = _resolve_path(spark, location)
    return fs.getContentSummary(path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, path = _resolve_path(spark, folder)
    if not fs.exists(path):
        return []
    # Concatenate the paths in the JVM, because one Py4J call per entry is slow for a long-lived table.
    paths = _jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(path)
    )
    listing = _jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\n")
    names = (line.rpartition("/")[2] for line in listing.splitlines())
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file."""
    fs, path = _resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return _jvm_class(spark, "org.apache.commons.io.IOUtils").toString(
            stream, "UTF-8"
        )
    finally:
        stream.close()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, temp_path = _resolve_path(spark, f"{folder}/_{name}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, _resolve_path(spark, f"{folder}/{name}")[1]):
        raise OSError(f"could not publish {folder}/{name}")


class OwnedFolder:
    """A uniquely named directory that this run creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent}/millrace-{uuid4().hex}"
        self._system, self._path = _resolve_path(spark, self.location)
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the Spark application exits."""
        self._system.deleteOnExit(self._path)
