"""Path and metadata file helpers that use the same Hadoop file system as Spark for each path."""

import hashlib
import json
import posixpath
from collections.abc import Iterator
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

join = posixpath.join


def sanitize_name(text: str) -> str:
    """Percent-encode `text` as a single path segment to prevent path traversal."""
    return quote(text, safe="").replace(".", "%2E")


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including its file system scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, get_fs_and_path(spark, destination)[1]):
        raise OSError(f"could not move {source} to {destination}")


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise an error if `path` was not provided or does not exist."""
    if not path:
        raise ValueError(f"no {description} was given")
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} {path} does not exist")


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the `_SUCCESS` marker of a completed write."""
    return exists(spark, join(folder, "_SUCCESS"))


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Write a `_SUCCESS` marker to a directory whose files were staged elsewhere and moved in."""
    write_bytes(spark, join(folder, "_SUCCESS"), b"")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def fingerprint_path(spark: SparkSession, path: str, with_times: bool = True) -> str:
    """Hash the names, sizes and, optionally, modification times of all files at or under `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)

    def iter_file_metadata(folder: Any, prefix: str) -> Iterator[tuple]:
        for status in fs.listStatus(folder):
            relative_path = join(prefix, status.getPath().getName())
            if status.isDirectory():
                yield from iter_file_metadata(status.getPath(), relative_path)
            else:
                yield relative_path, status.getLen(), (
                    status.getModificationTime() if with_times else 0
                )

    return hashlib.sha256(
        json.dumps(sorted(iter_file_metadata(hadoop_path, ""))).encode()
    ).hexdigest()[:20]


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that uses the session's Parquet codec, defaulting to Zstandard."""
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return df.write.option("compression", codec)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, note: dict) -> None:
    """Write a small JSON metadata file, overwriting it if it exists."""
    write_bytes(spark, path, json.dumps(note).encode())


def read_json_metadata(spark: SparkSession, path: str) -> dict | None:
    """Read the JSON file at `path`, or return None if it is missing or partially written."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
