"""Where jobs write: versioned outputs under the session's shared folder.

Jobs that must leave a table behind ("written as a new version") write under
the folder the session names in ``spark.checkpoint.dir``. Each run takes a
fresh sub-folder, so a failed run never damages an earlier one and nothing
is ever removed.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for outputs and lineage cuts, from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/lineage")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used: ``<root>/ordenia/<job>/<time>-<uuid>``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/ordenia/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_version(df: DataFrame, path: str, sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return it read back.

    Reading back with the written schema cuts the lineage, so later steps do
    not recompute the job that produced the table.
    """
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives executor loss).

    The frame is persisted while it is checkpointed, so its plan runs once
    rather than once to count and again to write.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist()
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def set_down(df: DataFrame) -> DataFrame:
    """``df`` written under the shared folder and read back, for steps that combine many such frames.

    Unlike the partitions of ``cut_lineage``, which stay as many as the shuffle
    that made them and add up in unions, the files are read by as many tasks as
    their rows need, and their size tells which join to take.
    """
    return write_version(df, new_run_dir(df.sparkSession, "steps"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (any Hadoop scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in folder ``path``, sorted; none when it does not exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small marker file (commit record) at ``path``, failing if present."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Contents of a marker file, or None when it does not exist."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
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


def once(spark: SparkSession, ref: str, fresh: str, write: Callable[[str], object]) -> str:
    """Folder of an output that is written a single time: the file ``ref`` commits it.

    A crashed attempt leaves an unreferenced folder behind; the next attempt
    writes to its own ``fresh`` folder instead of touching it.
    """
    existing = read_marker(spark, ref)
    if existing:
        return existing.strip()
    write(fresh)
    write_marker(spark, ref, fresh)
    return fresh


def files_digest(spark: SparkSession, df: DataFrame) -> str:
    """A digest that changes when a file behind ``df`` is added, removed or written again."""
    jvm, found = spark.sparkContext._jvm, []
    for name in sorted(df.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(name)
        status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
        found.append(f"{name} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(found).encode()).hexdigest()[:32]
