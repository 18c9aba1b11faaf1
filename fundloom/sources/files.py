"""File utilities for any file system accessible through the session's Hadoop configuration."""

import json
import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_SPARK_OUTPUT_PATTERN = re.compile(r"part-\d+-|_temporary$|\w+=")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the file size in bytes."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.getFileStatus(path).getLen()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def require_replaceable(spark: SparkSession, location: str) -> None:
    """Raise FileExistsError unless `location` is missing, empty or the output of a Spark job."""
    if exists(spark, f"{location}/_SUCCESS"):
        return
    if not all(
        _SPARK_OUTPUT_PATTERN.match(name) for name in list_names(spark, location)
    ):
        raise FileExistsError(
            f"{location} is not the output of an earlier run, so it will not be replaced"
        )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raises FileExistsError if `target` already exists."""
    fs, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}")


def create_json(spark: SparkSession, location: str, content: dict) -> None:
    """Create a small JSON file atomically by writing a temporary file and renaming it."""
    temp_location = f"{location}.{uuid.uuid4().hex}.draft"
    fs, path = resolve_hadoop_path(spark, temp_location)
    stream = fs.create(path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    rename(spark, temp_location, location)


def read_json(spark: SparkSession, location: str) -> dict:
    """Read and parse a small JSON file."""
    fs, path = resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
