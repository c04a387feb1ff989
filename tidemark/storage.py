"""Shared storage for lineage cuts, stored tables and atomic publishing.

Intermediate tables go under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local temp folder, so any
executor can read them after another is lost. File operations go through
the Hadoop FileSystem API of the session, which works for HDFS, object
stores and local paths alike.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


_scratch: ContextVar[str | None] = ContextVar("scratch", default=None)


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is set."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one run."""
    return f"{_scratch.get() or shared_dir(spark)}/tidemark-{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Tables stored inside the block are removed when it ends, so what is read later must be written elsewhere."""
    path = fresh_dir(spark, "scratch")
    token = _scratch.set(path)
    try:
        yield
    finally:
        _scratch.reset(token)
        Files(spark, path).delete_own(path)


class Files:
    """Thin access to the Hadoop FileSystem that holds ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def depth(self, path: str) -> int:
        """The number of folders from the file system's root down to ``path``."""
        return self._fs.makeQualified(self._p(path)).depth()

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))

    def rename(self, src: str, dst: str) -> bool:
        """Atomic on HDFS and local file systems; ``dst`` must not exist."""
        return bool(self._fs.rename(self._p(src), self._p(dst)))

    def delete_own(self, path: str) -> None:
        """Remove a folder this process created in the same run."""
        self._fs.delete(self._p(path), True)

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._p(path)))

    def write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._p(path), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def create_once(self, path: str, text: str) -> bool:
        """Create a small file with all its text unless it exists; of several writers at once one succeeds.

        Holds on HDFS (a rename that refuses an existing target) and on local and
        mounted file systems (a hard link).
        """
        folder, _, name = path.rpartition("/")
        draft = f"{folder}/.{name}-{uuid.uuid4().hex}"
        self.write_text(draft, text)
        try:
            if self._fs.getScheme() == "file":
                source, target = (self._jvm.java.io.File(self._p(p).toUri().getPath()).toPath() for p in (draft, path))
                self._jvm.java.nio.file.Files.createLink(target, source)
            else:
                self._rename_new(draft, path)
            return True
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
                return False
            raise
        finally:
            self.delete_own(draft)

    def _rename_new(self, src: str, dst: str) -> None:
        """Rename a file; fails when ``dst`` exists."""
        fs = self._jvm.org.apache.hadoop.fs
        options = self._gateway.new_array(fs.Options.Rename, 1)
        options[0] = fs.Options.Rename.NONE
        fs.FileContext.getFileContext(self._fs.getUri(), self._conf).rename(self._p(src), self._p(dst), options)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._p(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


def materialize(df, purpose: str):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage and fixes the values of non-deterministic columns
    (partition ids, generated ids) for every later consumer; an executor lost
    afterwards costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path, compression="zstd")
    return spark.read.parquet(path)


def clustered(df):
    """Cluster rows by feed and batch before a write partitioned by them.

    A ``rebalance`` hint lets adaptive execution gather each partition
    folder's rows into few files while still splitting an oversized (skewed)
    feed and batch over several tasks, which a plain ``repartition`` would
    not.
    """
    from tidemark.spec import BATCH, FEED

    return df.hint("rebalance", FEED, BATCH)
