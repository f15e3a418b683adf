"""Minimal file-system calls for the warehouse layout (existence, listing, small markers).

They go through Hadoop's FileSystem, the same layer Spark writes with, so they work on any
store Spark can write to (local disk, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file (fails if it already exists, so a marker is written once)."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file into a folder, which is made if missing; fails where the target exists."""
    fs, p = _fs_path(spark, source)
    _, to = _fs_path(spark, target)
    fs.mkdirs(to.getParent())
    if fs.exists(to) or not fs.rename(p, to):
        raise FileExistsError(f"can't move {source} to {target}")


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    fs, p = _fs_path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def read_marker(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, empty if it has none; only the file's beginning is read."""
    fs, p = _fs_path(spark, path)
    io = spark.sparkContext._jvm.java.io
    reader = io.BufferedReader(io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        return str(reader.readLine() or "")
    finally:
        reader.close()
