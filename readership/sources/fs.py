"""Small file-system operations through Hadoop's FileSystem API.

Going through the JVM keeps every path scheme Spark supports (local files,
HDFS, object stores) working the same way.  Only the calls the writers need
are here: exclusive creation of small commit files, listing, reading and
renaming into place.
"""

import posixpath
import uuid

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _hadoop_conf(spark: SparkSession):
    return spark.sparkContext._jsc.hadoopConfiguration()


def hpath(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def filesystem(spark: SparkSession, path: str):
    return hpath(spark, path).getFileSystem(_hadoop_conf(spark))


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme and authority included)."""
    p = hpath(spark, path)
    return p.getFileSystem(_hadoop_conf(spark)).makeQualified(p).toString()


def exists(spark: SparkSession, path: str) -> bool:
    return filesystem(spark, path).exists(hpath(spark, path))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs = filesystem(spark, path)
    p = hpath(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def mkdirs(spark: SparkSession, path: str) -> None:
    filesystem(spark, path).mkdirs(hpath(spark, path))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it does not exist."""
    fs = filesystem(spark, path)
    p = hpath(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def create_exclusive(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small UTF-8 file; False if it already exists (someone committed first).

    The file is written under a name of its own and then renamed without
    overwriting, so a stop in between leaves no empty or half-written file.
    """
    own = f"{posixpath.dirname(path)}/.{unique_name('new')}"
    out = filesystem(spark, own).create(hpath(spark, own), False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    try:
        _move(spark, own, path, "NONE")
    except Exception:
        delete_own(spark, own)
        if exists(spark, path):
            return False
        raise
    return True


def read_text(spark: SparkSession, path: str) -> str:
    stream = filesystem(spark, path).open(hpath(spark, path))
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def rename_replacing(spark: SparkSession, src: str, dst: str) -> None:
    """Move the file ``src`` to ``dst``, replacing a file already at ``dst`` in one step."""
    _move(spark, src, dst, "OVERWRITE")


def _move(spark: SparkSession, src: str, dst: str, option: str) -> None:
    jvm = _jvm(spark)
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = getattr(rename, option)
    src_p = hpath(spark, src)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(src_p.toUri(), _hadoop_conf(spark))
    files.rename(src_p, hpath(spark, dst), options)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` (which must not exist); one atomic step on HDFS."""
    if not filesystem(spark, src).rename(hpath(spark, src), hpath(spark, dst)):
        raise OSError(f"could not move {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging path that the calling writer created in this run."""
    filesystem(spark, path).delete(hpath(spark, path), True)


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"
