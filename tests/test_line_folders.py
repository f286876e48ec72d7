"""Text lines in one folder per key: a new export matches Spark's partitioned writer, at the cost of its lines alone."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tickerlens.session import new_run_folder
from tickerlens.sources.line_folders import write_lines

# Keys made up for the test: NULL, empty, and with characters that folder names escape.
KEYS = [None, "", "plain", "a/b", "x=1%", "tab\tquote\"'", "[é] {ü}^", "line\nend", "..", "q?*:#\\"]


def _folders(path):
    return {d.name: sorted(line for f in d.glob("part-*") for line in f.read_bytes().splitlines()) for d in Path(path).iterdir()
            if d.name.startswith("key=")}


def test_new_folders_match_a_partitioned_write(spark):
    lines = spark.createDataFrame([(k, f"{i} é {n}") for i, k in enumerate(KEYS) for n in range(i + 1)], "key string, value string")
    path, expected = new_run_folder(spark, "test_lines"), new_run_folder(spark, "test_lines")
    write_lines(lines, "key", path)
    lines.write.partitionBy("key").text(expected)
    assert _folders(path) == _folders(expected)
    assert len(_folders(path)) == len(KEYS) - 1


def test_new_folders_hold_their_lines_and_nothing_else(spark):
    """Checksum files show that Hadoop made the files, which on a local disk can start a process for each."""
    path = Path(new_run_folder(spark, "test_lines"))
    write_lines(spark.range(40).selectExpr("string(id % 20) key", "string(id) value"), "key", str(path))
    assert len(_folders(path)) == 20
    assert [f for f in path.rglob("*") if f.is_file() and not f.name.startswith("part-")] == []
    assert [f for f in path.parent.iterdir() if f.name.startswith(f".{path.name}")] == []


def test_a_failed_write_leaves_nothing(spark):
    path = Path(new_run_folder(spark, "test_lines"))
    path.parent.mkdir(parents=True, exist_ok=True)
    value = F.when(F.col("id") < 15, F.col("id").cast("string")).otherwise(F.raise_error(F.lit("made up for the test")))
    with pytest.raises(Exception, match="made up for the test"):
        write_lines(spark.range(20).select(F.col("id").cast("string").alias("key"), value.alias("value")), "key", str(path))
    assert [f for f in path.parent.iterdir() if path.name in f.name] == []


def test_a_frequent_key_keeps_all_lines_over_several_files(spark):
    path = new_run_folder(spark, "test_lines")
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        write_lines(spark.range(0, 20_000, 1, 8).selectExpr("if(id % 10 = 0, string(id % 70), 'hot') key", "sha2(string(id), 256) value"),
                    "key", f"file://{path}")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(list(Path(path, "key=hot").glob("part-*"))) > 1
    assert len(set(_folders(path)["key=hot"])) == 18_000 and sum(map(len, _folders(path).values())) == 20_000
