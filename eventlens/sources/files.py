"""Directory listing and marker file helpers for any Hadoop file system configured in Spark."""

import json
import uuid

from pyspark.sql import SparkSession


def join(root: str, *parts: str) -> str:
    """Join the parts of a path or URI."""
    return "/".join([str(root).rstrip("/"), *parts])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_file_count_and_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the number of files under a directory and their total size in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def list_data_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Recursively list the files Spark would read, mapping each relative path to its size in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    sizes = {}
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if status.isFile():
            sizes[name] = status.getLen()
        else:
            nested_sizes = list_data_files(spark, join(folder, name))
            sizes |= {join(name, path): size for path, size in nested_sizes.items()}
    return sizes


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, creating parent directories as needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file."""
    write_text(spark, path, json.dumps(content))


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file, returning None if it is missing or invalid (e.g. partially written)."""
    try:
        return json.loads(read_text(spark, path)) if exists(spark, path) else None
    except json.JSONDecodeError:
        return None


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must be on the same file system and not exist yet."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Move data files to `target`, preserving relative paths. A retry moves any remaining files."""
    for relative_path in list_data_files(spark, source):
        rename(spark, join(source, relative_path), join(target, relative_path))


class TempFolder:
    """A uniquely named temporary directory, deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self.path = join(parent, f"{purpose}-{uuid.uuid4().hex}")
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
