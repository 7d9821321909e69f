"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def join(base_dir: str, *parts: str) -> str:
    """Join path segments onto a base path or URI."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that resolves identically in the catalog and from any working directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its encoded URI as returned by ``DataFrame.inputFiles``."""
    fs, hadoop_path = get_fs_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def find_data_file(spark: SparkSession, base_dir: str) -> str | None:
    """Return one committed Spark part file under ``base_dir`` without a full listing, or ``None`` if there is none."""
    fs, hadoop_path = get_fs_and_path(spark, base_dir)
    if fs.exists(hadoop_path):
        file_iterator = fs.listFiles(hadoop_path, True)
        while file_iterator.hasNext():
            path = file_iterator.next().getPath()
            if (
                path.getName().startswith("part-")
                and "/_temporary/" not in path.toString()
            ):
                return path.toString()
    return None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. The write is not atomic, so the file must have no concurrent readers."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by renaming a temporary file. An existing file is never overwritten."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = get_fs_and_path(
        spark, join(hadoop_path.getParent().toString(), f"_draft-{uuid.uuid4().hex}")
    )
    write_text(spark, temp_path.toString(), text)
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")
