"""Master tables, stored views and keyed tables on plain files.

* Master tables are append-only and partitioned by day, so weekly views prune to seven partitions.
* Stored views are replaced as a whole by committing a new snapshot; old snapshots are not deleted.
* Keyed tables take upserts. Without a table format such as Delta at hand, each write lands in its
  own fresh folder and is then recorded in a small commit log; readers only look at committed
  versions, so a half-written version is never seen, and a replayed write (same N) changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named table stored as Parquet under ``tables_dir`` (a file or a folder of files)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# Column names of the master tables in stored (positional) order.
MASTER_COLUMNS = {
    "posts": ["created_at", "tweet_date", "tweet_id", "text", "retweets", "favorited", "user_id"],
    "quotes": ["ticker", "trading_day", "day_open", "day_high", "day_low", "day_close", "day_volume", "received"],
}


def read_master(spark: SparkSession, path: str, kind: str, fmt: str = "parquet") -> DataFrame:
    """A post or quote master; tables stored with positional names (``col0``, ``col1``, ...) get the
    names of the master schema, so masters written by earlier tooling can be read as they are."""
    df = spark.read.format(fmt).load(path)
    names = MASTER_COLUMNS[kind]
    positional = {f"col{i}": name for i, name in enumerate(names)}
    if set(positional) <= set(df.columns):
        df = df.withColumnsRenamed(positional)
    return df.select(*names)


def write_master(df: DataFrame, path: str, day_col: str, reset: bool = False, fmt: str = "parquet") -> None:
    """Append rows to a master table partitioned by day; ``reset`` empties it first.

    Repeated deliveries are kept: the master is history, deduplication happens in the views. The
    ``rebalance`` hint gives each day a few evenly sized files instead of one file per task and day.
    """
    out = df.hint("rebalance", day_col)
    out.write.mode("overwrite" if reset else "append").partitionBy(day_col).format(fmt).save(path)


def materialize_view(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Store ``df`` as the newest snapshot of the view at ``path`` and return a reader over it.

    Each refresh is a new committed snapshot of a ``KeyedTable``; readers take the newest one, so
    replacing a view never deletes files and a reader never sees a half-written view. Reading back
    cuts the lineage: later views built on this one start from files, not from a recomputation.
    """
    table = KeyedTable(df.sparkSession, path)
    version = table.next_version()
    table.write_version(df, version, partition_by)
    return table.read_versions(df.schema, [version]).drop(KeyedTable.VERSION)


#: Streams fold a keyed table's versions into one snapshot after this many micro-batches.
COMPACT_EVERY = 100


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """A Parquet table at ``path``, or ``None`` when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def newest_rows(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """The rows holding the greatest ``version`` of their key, ties all kept."""
    newest_first = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return rows.withColumn("_rank", F.rank().over(newest_first)).filter("_rank = 1").drop("_rank")


class KeyedTable:
    """A table of committed versions under ``path``; see the module docstring.

    Streams write one version per micro-batch. ``compact`` folds every committed version into one
    snapshot (``compacted=N`` covers versions up to N), after which readers open that snapshot plus
    the versions written since, so a long-running stream's table stays cheap to read.
    """

    VERSION = "version"
    _COMMIT = T.StructType([T.StructField("version", T.LongType()), T.StructField("kind", T.StringType()),
                            T.StructField("folder", T.StringType())])

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.commits = f"{self.path}/_commits"

    def _commit_rows(self) -> list[tuple[int, str, str]]:
        """The commits since the last compaction, that one and the version it covers included.

        These are the only ones that readers and replayed batches need, so their number is bounded by
        how often the table is compacted, not by its age. Empty before the first commit.
        """
        log = read_if_present(self.spark, self.commits, self._COMMIT)
        if log is None:
            return []
        covered = F.max(F.when(F.col("kind") == "compacted", F.col("version"))).over(Window.partitionBy())
        recent = (log.distinct().withColumn("covered", covered)
                  .filter(F.col("covered").isNull() | (F.col("version") >= F.col("covered"))))
        return [(r.version, r.kind, r.folder) for r in recent.collect()]

    def _commit(self, version: int, kind: str, folder: str) -> None:
        row = self.spark.range(1).select(F.lit(version).cast("long").alias("version"), F.lit(kind).alias("kind"),
                                         F.lit(folder).alias("folder"))
        row.coalesce(1).write.mode("append").parquet(self.commits)

    def committed_versions(self) -> list[int]:
        return sorted(self._folders("version"))

    def compacted_up_to(self) -> int | None:
        return max(self._folders("compacted"), default=None)

    def _folders(self, kind: str) -> dict[int, str]:
        """The committed folder of each version; logs without folder names used one folder per version."""
        plain = {"version": self.VERSION, "compacted": "compacted"}[kind]
        return {v: folder or f"{plain}={v}" for v, k, folder in self._commit_rows() if k == kind}

    def write_version(self, df: DataFrame, version: int, partition_by: Sequence[str] | None = None) -> None:
        """Write ``df`` to a fresh folder and commit it as version ``version``.

        A version that is already committed stays as it is, so a replayed batch changes nothing and no
        folder is ever written while it may be read.
        """
        if version in self._folders("version"):
            return
        writer = df.write
        if partition_by:
            writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
        folder = f"attempt=a{uuid.uuid4().hex[:12]}/{self.VERSION}={version}"
        writer.parquet(f"{self.path}/{folder}")
        self._commit(version, "version", folder)

    def read_versions(self, schema: T.StructType, versions: Sequence[int] | None = None) -> DataFrame:
        """Rows of the given committed versions (default: the compacted snapshot and all later
        versions), with a ``version`` column; snapshot rows carry the version they cover."""
        full = T.StructType(list(schema.fields) + [T.StructField(self.VERSION, T.LongType())])
        base = None if versions is not None else self.compacted_up_to()
        if versions is None:
            versions = [v for v in self.committed_versions() if base is None or v > base]
        parts, folders = [], self._folders("version")
        if versions:
            parts.append(self.spark.read.schema(full).option("basePath", self.path).parquet(
                *[f"{self.path}/{folders[v]}" for v in versions]).select(*full.names))
        if base is not None:
            snapshot = self.spark.read.schema(schema).parquet(f"{self.path}/{self._folders('compacted')[base]}")
            parts.append(snapshot.withColumn(self.VERSION, F.lit(base).cast("long")))
        if not parts:
            return self.spark.createDataFrame([], full)
        out = parts[0]
        for extra in parts[1:]:
            out = out.unionByName(extra)
        return out.select(*[f.name for f in full.fields])

    def compact(self, schema: T.StructType, fold) -> None:
        """Replace everything committed so far by ``fold(rows)``, a frame of the same schema that
        readers treat exactly as the versions it replaces (e.g. the latest rows per key)."""
        versions = self.committed_versions()
        if not versions or versions[-1] == self.compacted_up_to():
            return
        covers = versions[-1]
        rows = self.read_versions(schema)
        folder = f"snapshot-{uuid.uuid4().hex[:12]}"
        fold(rows).select(*schema.names).write.parquet(f"{self.path}/{folder}")
        self._commit(covers, "compacted", folder)

    def compact_when_due(self, batch_id: int, every: int | None, schema: T.StructType, fold) -> None:
        """``compact`` after every ``every`` micro-batches; never if it is ``None``."""
        if every and (batch_id + 1) % every == 0:
            self.compact(schema, fold)

    def latest(self, schema: T.StructType) -> DataFrame:
        """The newest committed version as a complete snapshot."""
        versions = self.committed_versions()
        return self.read_versions(schema, versions[-1:]).drop(self.VERSION)

    def latest_per_key(self, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
        """For each key, all rows of the newest version that wrote the key (merge-on-read upsert)."""
        return newest_rows(self.read_versions(schema), keys, self.VERSION).drop(self.VERSION)

    def next_version(self) -> int:
        versions = self.committed_versions()
        return (versions[-1] + 1) if versions else 0


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` where NULL matches NULL, keeping a single copy of each key column."""
    l_alias, r_alias = left.alias("_l"), right.alias("_r")
    cond: Column | None = None
    for k in keys:
        c = F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
        cond = c if cond is None else cond & c
    joined = l_alias.join(r_alias, cond, how)
    key_cols = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) if how in ("full", "outer", "right")
                else F.col(f"_l.{k}").alias(k) for k in keys]
    rest_l = [F.col(f"_l.{c}").alias(c) for c in left.columns if c not in keys]
    rest_r = [F.col(f"_r.{c}").alias(c) for c in right.columns if c not in keys] if how not in ("left_semi", "left_anti") else []
    return joined.select(*key_cols, *rest_l, *rest_r)
