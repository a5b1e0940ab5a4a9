"""Result tables and folders of files."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def write_result(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a batch result as a Parquet table."""
    df.write.mode(mode).parquet(path)


def move_folders(spark: SparkSession, source: str, target: str, name: str) -> None:
    """Move every partition folder ``source/<column>=<value>`` to ``target/<value>/<name>``.

    Works on any file system that Spark writes to. A folder that is in place already stays as it is."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(source).getFileSystem(spark._jsc.hadoopConfiguration())
    for folder in files.listStatus(path(source)):
        if folder.isDirectory():
            place = path(f"{target}/{folder.getPath().getName().split('=', 1)[1]}", name)
            files.mkdirs(place.getParent())
            if not files.exists(place) and not files.rename(folder.getPath(), place):
                raise OSError(f"could not move {folder.getPath()} to {place}")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller wrote itself."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def folder_exists(spark: SparkSession, folder: str) -> bool:
    """Whether there is such a folder, on any file system that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI for use inside tasks, and the path on it."""
    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def exists(folder: str, name: str) -> bool:
    files, root = file_system(folder)
    return files.get_file_info(f"{root}/{name}").type != fs.FileType.NotFound


def write_whole(folder: str, name: str, data: bytes) -> None:
    """Write ``folder/name`` so that it appears complete or not at all; an equal file there is replaced."""
    files, root = file_system(folder)
    parent = f"{root}/{name}".rsplit("/", 1)[0]
    files.create_dir(parent)
    aside = f"{parent}/_{uuid.uuid4().hex}"
    with files.open_output_stream(aside) as out:
        out.write(data)
    files.move(aside, f"{root}/{name}")
