"""Small-file I/O and file listing on any Hadoop-compatible file system."""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first data file at ``path``, if any, without a full listing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    for status in fs.globStatus(hadoop_path) or []:
        files = fs.listFiles(status.getPath(), True)
        while files.hasNext():
            name = files.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
    return None


def find_non_table_entry(spark: SparkSession, path: str) -> str | None:
    """Return the name of an entry at ``path`` that is not Spark table output, if any."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (entry.getPath().getName() for entry in entries)
    return next(
        (name for name in names if not name.startswith(("part-", "_", "._", ".part-"))),
        None,
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path`` in the form that Spark readers accept."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small file, overwriting any existing one."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small object, such as settings or metrics, as one line of JSON."""
    write_bytes(spark, path, (json.dumps(content, default=str) + "\n").encode())


def read_json_if_exists(spark: SparkSession, path: str) -> Any | None:
    """Read a JSON file, returning None if it is missing, empty or malformed (a partial write)."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path) or not fs.getFileStatus(hadoop_path).getLen():
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file, raising ``FileNotFoundError`` if it is missing or incomplete."""
    content = read_json_if_exists(spark, path)
    if content is None:
        raise FileNotFoundError(f"No complete document at {path}")
    return content


def fingerprint(content: Any) -> str:
    """Return a short hash of JSON-serializable content, which may include dataclasses."""
    encoded = json.dumps(content, sort_keys=True, default=asdict).encode()
    return hashlib.sha256(encoded).hexdigest()[:16]


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str | None:
    """Hash the path, size and mtime of all files under ``paths``; return None if any is missing.

    Spark lists the files without opening them. Hidden files contribute only their size.
    """
    if not all(exists(spark, path) for path in paths):
        return None
    files_df = spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    )
    metadata_hash = xxhash64("path", "length", "modificationTime")
    resolved_paths = (_get_fs_and_path(spark, path) for path in paths)
    sizes = [
        fs.getContentSummary(hadoop_path).getLength()
        for fs, hadoop_path in resolved_paths
    ]
    return fingerprint(
        [sizes, files_df.agg(count("*"), bit_xor(metadata_hash)).first()]
    )


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
