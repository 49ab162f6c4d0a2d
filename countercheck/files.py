"""File utilities for any Hadoop-compatible file system that Spark can access."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def create_temp_directory(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. Raises if the path exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def remove_temp_directory(spark: SparkSession, path: str) -> None:
    """Delete a directory. Raises unless `create_temp_directory` created it in this application."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.cancelDeleteOnExit(hadoop_path):
        raise PermissionError(f"{path} is not a temporary folder of this application")
    file_system.delete(hadoop_path, True)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a completion marker."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a file written by `write_text_file`. Returns None if it is missing or empty."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode() or None
    finally:
        stream.close()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_first_bytes(spark: SparkSession, path: str, length: int) -> bytes:
    """Read up to the first `length` bytes of a file, decompressing it based on its extension."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    compression = spark._jvm.org.apache.hadoop.io.compress
    codec = compression.CompressionCodecFactory(file_system.getConf()).getCodec(
        hadoop_path
    )
    stream = file_system.open(hadoop_path)
    try:
        if codec:
            stream = codec.createInputStream(stream)
        return bytes(stream.readNBytes(length))
    finally:
        stream.close()
