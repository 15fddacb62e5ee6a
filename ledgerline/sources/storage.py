"""File-system helpers through the Hadoop FileSystem that Spark itself uses.

These only list, stat and test paths, plus remove folders that the caller
created in the same run (staging areas). They work for any URI scheme Spark
is configured for (local, HDFS, object stores).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileInfo:
    path: str
    length: int
    modified: int


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark batch write into ``path`` committed (``_SUCCESS`` is present)."""
    return exists(spark, join(path, "_SUCCESS"))


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[FileInfo]:
    """Data files under ``path``, recursively, skipping hidden and metadata files."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        st = it.next()
        p = st.getPath()
        rel = str(p.toString())[len(str(fs.makeQualified(jpath).toString())):]
        if any(part.startswith((".", "_")) for part in rel.strip("/").split("/") if "=" not in part):
            continue
        if suffix and not p.getName().endswith(suffix):
            continue
        out.append(FileInfo(str(p.toString()), int(st.getLen()), int(st.getModificationTime())))
    return sorted(out, key=lambda f: f.path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling job created earlier in this run."""
    fs, jpath = _fs_and_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a state marker), replacing it."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark._jvm
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def join(base: str, *parts: str) -> str:
    out = base.rstrip("/")
    for p in parts:
        out = out + "/" + p.strip("/")
    return out
