"""File and directory operations on the Hadoop file system configured for the session."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def list_partition_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the ``column=value`` partition directories under ``folder``."""
    return [name for name in list_names(spark, folder) if "=" in name]


def publish_atomically(spark: SparkSession, staged: str, target: str) -> None:
    """Atomically rename a fully written file or directory to a target that must not yet exist."""
    file_system, source = _resolve_hadoop_path(spark, staged)
    _, destination = _resolve_hadoop_path(spark, target)
    if file_system.exists(destination):
        raise FileExistsError(target)
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(source, destination):
        raise OSError(f"Could not publish {staged} as {target}")


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    staged = f"{path}.{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, staged)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    publish_atomically(spark, staged, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
