"""File system helpers that work with any Hadoop-compatible storage."""

import json
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

SUCCESS_MARKER = "_SUCCESS"


def join(folder: str, *parts: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def partition(spark: SparkSession, column: str, value: str) -> str:
    """Return Spark's folder name for a partition, with unsafe characters escaped."""
    utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return utils.getPartitionPathString(column, value)


def has_subfolders(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` exists and contains a subfolder."""
    fs, pattern = _resolve(spark, join(folder, "*"))
    return any(status.isDirectory() for status in fs.globStatus(pattern) or [])


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the success marker of a completed Spark write."""
    fs, marker = _resolve(spark, join(folder, SUCCESS_MARKER))
    return fs.exists(marker)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file rather than a folder or glob pattern."""
    fs, path = _resolve(spark, location)
    return fs.isFile(path)


def list_completed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the subfolders that contain a success marker."""
    fs, pattern = _resolve(spark, join(folder, "*", SUCCESS_MARKER))
    return [
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or []
    ]


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under ``folder``."""
    fs, path = _resolve(spark, folder)
    return fs.getContentSummary(path).getLength()


def listing_digest(spark: SparkSession, location: str) -> int | None:
    """Hash the paths, sizes and modification times of the files without opening them."""
    files_df = spark.read.format("binaryFile").load(location, recursiveFileLookup=True)
    return files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def write_json_atomic(spark: SparkSession, location: str, payload: dict) -> None:
    """Atomically create a small JSON file without running a Spark job."""
    fs, path = _resolve(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(payload).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, path):
        raise OSError(f"could not create {location}")


def read_json(spark: SparkSession, location: str) -> dict | None:
    """Read a file written by ``write_json_atomic``, or return None if it does not exist."""
    fs, path = _resolve(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def remove_at_exit(spark: SparkSession, temp_folder: str) -> None:
    """Mark a temporary folder created by this run for deletion when the application exits."""
    fs, path = _resolve(spark, temp_folder)
    fs.deleteOnExit(path)


def remove_now(spark: SparkSession, temp_folder: str) -> None:
    """Recursively delete a temporary folder created by this run."""
    fs, path = _resolve(spark, temp_folder)
    fs.delete(path, True)


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
