"""Hadoop FileSystem helpers for small files such as commit markers and model parameters."""

from pyspark.sql import SparkSession


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a folder."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent folders as needed. Fail if the file exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
