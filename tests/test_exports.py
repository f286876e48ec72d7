"""JSON Lines export: one folder per author, line counts, and replacement of present authors only."""

import datetime as dt
import json
from pathlib import Path

from tickerlens.schemas import POST_MASTER
from tickerlens.session import new_run_folder
from tickerlens.sources.topics import export_json


def _rows(author, n, day="2025-03-01"):
    return [("t", dt.date.fromisoformat(day), f"{author}-{i}", "x", i, None, author) for i in range(n)]


def _lines(folder):
    return [json.loads(line) for f in Path(folder).glob("part-*") for line in f.read_text().splitlines()]


def test_export_writes_one_folder_per_author_and_replaces_only_present_ones(spark):
    path = new_run_folder(spark, "test_export")
    first = spark.createDataFrame(_rows("a", 3) + _rows("b", 2) + _rows(None, 1), POST_MASTER)
    counts = {r.user_id: r.records for r in export_json(first, path).collect()}
    assert counts == {"a": 3, "b": 2, None: 1}
    assert len(_lines(f"{path}/author=a")) == 3
    assert len(_lines(f"{path}/author=__HIVE_DEFAULT_PARTITION__")) == 1
    line = _lines(f"{path}/author=b")[0]
    assert list(line) == ["created_at", "created_at_day", "id_str", "text", "retweeted_count", "favorite_count",
                          "user_id"]
    assert line["favorite_count"] is None and line["created_at_day"] == "2025-03-01"
    second = spark.createDataFrame(_rows("a", 1), POST_MASTER)
    export_json(second, path)
    assert len(_lines(f"{path}/author=a")) == 1 and len(_lines(f"{path}/author=b")) == 2


def test_publishing_to_a_shared_topic_returns_only_this_publish(spark, odd):
    from tickerlens.plans import jobs
    from tickerlens.sources.topics import read_topic
    topic = new_run_folder(spark, "test_topic")
    first = jobs.land_live_quotes(spark, odd, topic=topic).count()
    second = jobs.land_live_quotes(spark, odd, topic=topic).count()
    assert first == second and read_topic(spark, topic).count() == first + second
