"""Hadoop FileSystem helpers for local and object store paths."""

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, defaulting to Spark's scheme and host."""
    fs, path = get_fs_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def path_exists(spark: SparkSession, location: str) -> bool:
    fs, path = get_fs_and_path(spark, location)
    return fs.exists(path)


def file_size(spark: SparkSession, location: str) -> int:
    fs, path = get_fs_and_path(spark, location)
    return fs.getFileStatus(path).getLen()


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in ``directory`` non-recursively. Return an empty list if it does not exist."""
    fs, path = get_fs_and_path(spark, directory)
    if not fs.exists(path):
        return []
    # Join the paths in the JVM: one Py4J call per entry would take longer than the listing itself.
    child_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(path)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(child_paths)
        .mkString("\0")
    )
    return [
        location.rpartition("/")[2] for location in joined_paths.split("\0") if location
    ]


def make_dirs(spark: SparkSession, directory: str) -> None:
    fs, path = get_fs_and_path(spark, directory)
    fs.mkdirs(path)


def create_marker_file(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, path = get_fs_and_path(spark, location)
    fs.createNewFile(path)
