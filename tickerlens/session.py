"""Session settings and the shared work folder.

Jobs that write (streams, snapshots, exports) keep their files under the folder named by the
session setting ``spark.checkpoint.dir``: on a cluster that is a shared file system every executor
can reach, so a lost executor or a restarted driver finds checkpoints and committed tables again.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job here relies on. The zone only affects display; all day arithmetic is done
#: on epoch values, so results do not depend on it.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


#: Work folders of local sessions that have no ``spark.checkpoint.dir``, by application id.
_LOCAL_WORK: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; used by tests, the timing script and examples.

    ``checkpoint_dir`` is used only when the session has no ``spark.checkpoint.dir`` of its own (for
    example from the cluster's defaults), which always wins.
    """
    builder = SparkSession.builder.master(master).config("spark.ui.enabled", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        _LOCAL_WORK.setdefault(spark.sparkContext.applicationId, checkpoint_dir)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables: the session's ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared folder (HDFS, S3, ...). Only a local-mode session
    without the setting uses a folder of its own: the one given to ``build_session``, else a fresh
    folder in the machine's temporary space, kept for the rest of the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
                               "that all executors can reach")
        app = spark.sparkContext.applicationId
        root = _LOCAL_WORK.setdefault(app, _LOCAL_WORK.get(app) or tempfile.mkdtemp(prefix="tickerlens-"))
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of ``job``; never reused, never deleted."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
