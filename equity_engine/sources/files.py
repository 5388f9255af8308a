"""Helpers for listing and moving paths and managing small marker files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import join, split

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def get_hidden_sibling_path(path: str, suffix: str) -> str:
    """Return a dot-prefixed sibling path, which readers of the parent folder ignore."""
    folder, name = split(path.rstrip("/"))
    return join(folder, f".{name}.{suffix}")


@contextmanager
def own_folder(
    spark: SparkSession, path: str, *, keep_on_success: bool = False
) -> Iterator[str]:
    """Yield a path that must not exist yet. Delete it on exit, unless the block succeeds with ``keep_on_success``."""
    if exists(spark, path):
        raise FileExistsError(f"{path} is already there")
    should_keep = False
    try:
        yield path
        should_keep = keep_on_success
    finally:
        if not should_keep:
            remove_owned_folder(spark, path)


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Only use this on folders that this process both named and populated."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def list_data_entries(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's entries, excluding the hidden and metadata entries that table readers ignore."""
    return [
        name for name in list_names(spark, folder) if not name.startswith((".", "_"))
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder with a single rename. A file overwrites any existing file at ``target``."""
    (fs, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    if not fs.rename(source_path, target_path):
        # Unlike the local file system, most stores need an explicit OVERWRITE option to replace a file.
        rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            fs.getUri(), fs.getConf()
        )
        file_context.rename(source_path, target_path, options)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small UTF-8 file, so readers never see partial content."""
    temp_path = get_hidden_sibling_path(path, uuid.uuid4().hex[:12])
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    if is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    ):
        # Skip the checksum sidecar file, which cannot be renamed atomically with the data file.
        fs = fs.getRawFileSystem()
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, returning None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
