"""Text lines in one folder per key, for exports that are read folder by folder."""

from __future__ import annotations

import contextlib
import itertools
import os
import re
import shutil
import uuid

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Bytes that Spark writes as ``%XX`` in the folder names of a partitioned table.
_ESCAPED = re.compile(rb"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_NO_KEY = b"__HIVE_DEFAULT_PARTITION__"


def write_lines(lines: DataFrame, folder_col: str, path: str) -> None:
    """Write ``value`` as text lines, one folder ``folder_col=key`` per key.

    Only the folders present in ``lines`` are replaced (dynamic partition overwrite); rows with a NULL
    or empty key share the default-partition folder. The ``rebalance`` hint lets adaptive execution
    split a frequent key's rows over several files and pack rare keys together, so the job is neither
    one task nor a flood of files.

    A new path on a local or mounted disk has nothing to replace, and its tasks make the folders
    themselves: without its native library, Hadoop starts a process for each file and folder it makes there,
    which takes far longer than writing them.
    """
    dealt = lines.hint("rebalance", folder_col)
    folder = _on_disk(lines.sparkSession, path)
    if folder and not os.path.lexists(folder) and _write_new(dealt, folder_col, folder):
        return
    (dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(folder_col).text(path))


def _on_disk(spark: SparkSession, path: str) -> str | None:
    """The absolute path of a folder on a local or mounted disk; ``None`` for other file systems."""
    if path.startswith("/") and spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS").startswith("file:"):
        path = f"file:{path}"
    local = re.fullmatch(r"file:(?://)?(/[^/].*)", path)
    return os.path.normpath(local[1]) if local else None


def _write_new(lines: DataFrame, folder_col: str, folder: str) -> bool:
    """Write all folders beside ``folder`` and give them its name at the end, so readers see all or nothing.

    Returns ``False``, with nothing written, if another job has made ``folder`` meanwhile.
    """
    staging = os.path.join(os.path.dirname(folder), f".{os.path.basename(folder)}-{uuid.uuid4().hex[:12]}")
    os.makedirs(staging)
    prefix = os.fsencode(f"{staging}/{folder_col}=")

    def write(batches):
        task = TaskContext.get()
        name = b"part-%05d.txt" % task.partitionId()
        unfinished = b".%s.%d" % (name, task.taskAttemptId())
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        for key, group in itertools.groupby(rows, lambda row: row[0] or None):
            into = prefix + (_ESCAPED.sub(lambda c: b"%%%02X" % ord(c[0]), key) if key else _NO_KEY)
            with contextlib.suppress(FileExistsError):
                os.mkdir(into)
            with open(b"%s/%s" % (into, unfinished), "wb") as file:
                file.writelines(value + b"\n" for _, value in group)
            os.replace(b"%s/%s" % (into, unfinished), b"%s/%s" % (into, name))
        yield from ()

    try:
        rows = lines.select(F.col(folder_col).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        rows.sortWithinPartitions("key").mapInArrow(write, "written boolean").write.format("noop").mode("overwrite").save()
        with contextlib.suppress(OSError):
            os.rename(staging, folder)
            return True
        shutil.rmtree(staging)
        return False
    except BaseException:
        shutil.rmtree(staging, ignore_errors=True)
        raise
