"""Session helpers: where a job may write its working tables.

Jobs cut lineage and publish snapshots under the shared folder the cluster
names in ``spark.checkpoint.dir``. Nothing here falls back to a machine-local
temporary folder; callers that run without a configured folder (tests, local
trials) must set one first with :func:`ensure_checkpoint_dir`.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared working folder of this session, without a trailing slash."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        root = fallback
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared working folder."""
    return "/".join([checkpoint_root(spark), *parts])


def fresh_path(spark: SparkSession, prefix: str) -> str:
    """A new, never used path below the shared working folder."""
    return work_path(spark, f"{prefix}-{uuid.uuid4().hex[:12]}")


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem and Path object for ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def delete(spark: SparkSession, path: str) -> bool:
    """Delete a file or folder that the caller made; returns False if there was none."""
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.delete(jpath, True))


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> bool:
    """Create a small text file; returns False if it exists and overwrite is off.

    The text is written under another name first and then renamed, so a reader or
    a writer that stops half-way never leaves part of a file under ``path``.
    """
    fs, jpath = hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    part = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex[:12]}.part")
    out = fs.create(part, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.valueOf("OVERWRITE" if overwrite else "NONE")
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(part.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(part, jpath, options)
    except Py4JJavaError as error:
        fs.delete(part, False)
        if not overwrite and fs.exists(jpath):
            return False
        raise error
    return True


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = hadoop_fs(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it does not exist)."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath))


def file_fingerprint(spark: SparkSession, path: str) -> str:
    """Length and modification time of every file below ``path``, as one string."""
    fs, jpath = hadoop_fs(spark, path)
    it = fs.listFiles(jpath, True)
    parts = []
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return "|".join(sorted(parts))
