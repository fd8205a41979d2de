"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from fnmatch import fnmatch

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    return get_filesystem_and_path(spark, path)[1].toString()


def uri(spark: SparkSession, path: str) -> str:
    """Return the absolute path as a percent-encoded URI, for non-Spark readers."""
    return get_filesystem_and_path(spark, path)[1].toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Check whether any file or directory matches a glob pattern."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a small marker file, returning an empty string if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file, overwriting any existing content."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory within one file system."""
    fs, source_path = get_filesystem_and_path(spark, source)
    if not fs.rename(source_path, get_filesystem_and_path(spark, destination)[1]):
        raise OSError(f"could not move {source} to {destination}")


def move_matching_files(
    spark: SparkSession, folder: str, pattern: str, destination: str
) -> None:
    """Move files whose names match a glob pattern from ``folder`` to ``destination``.

    The partition layout is preserved. The destination partition directories must already exist.
    """
    fs, source_path = get_filesystem_and_path(spark, folder)
    for status in fs.listStatus(source_path):
        name = status.getPath().getName()
        if "=" in name and status.isDirectory():
            move_matching_files(
                spark, f"{folder}/{name}", pattern, f"{destination}/{name}"
            )
        elif fnmatch(name, pattern):
            move(spark, f"{folder}/{name}", f"{destination}/{name}")
