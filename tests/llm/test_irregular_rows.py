"""Every corpus operator and pipeline stage on irregular rows, and on no rows at all. All texts are made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickerlens.llm import decontamination, exact_search, licenses, line_templates, mixing, near_duplicates, quality
from tickerlens.llm import repeated_passages, sharding, toxicity

#: Names that operators use inside; as extra columns they must not get in the way.
CLASHING = ["id", "score", "text_hash", "size", "shard", "slot", "leaks", "block", "band", "component_id", "toxicity", "part",
            "copies", "label", "set_id", "_part", "salt", "words", "target", "node", "license", "places"]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = "the quick brown fox jumps over the lazy dog near the old river bank while birds sing in tall trees"
ROWS = [
    (1, PROSE, "en", "a", 10), (1, PROSE, "en", "a", 10), (2, PROSE, None, None, None), (3, None, "en", "a", None),
    (4, "", "en", "b", 0), (4, "", "en", "b", 0), (5, " \t\n ", None, "b", 4), (None, "a row without an id", "en", None, 1),
    (None, None, None, None, None), (6, "one", "en", "c", 3), (7, "very long " * 30_000, "en", "c", 1), (8, "é ñ 漢字 \U0001f600", "en", "c", 1),
    (9, "other words about another matter altogether with no copy", "en", "a", 1),
]


@pytest.fixture(scope="module", params=["irregular", "none"])
def docs(request, spark):
    table = spark.createDataFrame(ROWS if request.param == "irregular" else [], COLUMNS)
    return table.withColumns({name: F.lit("x") for name in CLASHING})


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (6, 0, 1), (None, 1, 1), (9, None, None), (9, 1, 0), (9, 1, 0)], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, PROSE), (2, None), (None, PROSE), (3, ""), (4, "yes")], "item_id long, text string")


def test_operators_return_a_row_for_each_document(docs, labels):
    n = docs.count()
    results = [
        quality.score_quality(docs, quality.fit_quality(docs, labels)),
        toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)),
        near_duplicates.near_duplicates(docs), mixing.mix_sources(docs), sharding.balanced_shards(docs, 4), sharding.add_shards(docs, 4),
        repeated_passages.remove_repeated_passages(docs, window=5), line_templates.drop_recurring_lines(docs, least=2),
    ]
    assert [len(r.collect()) for r in results] == [n] * len(results)


def test_scores_are_probabilities_also_for_empty_texts(docs, labels):
    for rows in (quality.score_quality(docs, quality.fit_quality(docs, labels)).select("score"),
                 toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).select("toxicity")):
        assert all(r[0] is not None and 0 <= r[0] <= 1 for r in rows.collect())


def test_leaks_and_licences(docs, benchmark):
    marked = decontamination.mark_leaks(docs, benchmark)
    assert {(r.doc_id, tuple(x["item"] for x in r.leaks)) for r in marked.collect() if r.leaks} <= {(1, (1,)), (2, (1,))}
    assert licenses.scan_licenses(docs).collect() == []


def test_near_duplicate_removal_keeps_one_row_of_each_group(docs):
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect())
    if ids:
        # The copies of the first text leave one row; texts without words all stay.
        assert ids == sorted([(False, i) for i in (1, 3, 4, 4, 5, 6, 7, 8, 9)] + [(True, 0), (True, 0)])


def test_pipeline_stages(docs, labels, benchmark, tmp_path, spark):
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = docs.select("doc_id", "text", "lang", "source", "n_chars")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).select("*").columns == docs.columns
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == [*docs.columns, "shard"]


def test_search_leaves_out_unusable_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 0.0]), (None, [1.0, 1.0]), (7, [-1.0]), (8, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    found = exact_search.exact_top_k(vectors, vectors.where("vec_id < 7"), k=2, scale=1).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 5), (1, 2, 8, 0), (2, 1, 1, 5), (2, 2, 8, 0)]
    assert exact_search.exact_top_k(vectors.limit(0), vectors, k=2).collect() == []
