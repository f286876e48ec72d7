"""Physical plan properties that matter at scale."""

from tickerlens.plans import jobs


def _plan(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_week_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.posts_weekly(spark, sf001))
    assert "PushedFilters: [IsNotNull(tweet_date), GreaterThanOrEqual(tweet_date,2025-02-24), " \
           "LessThanOrEqual(tweet_date,2025-03-02)]" in plan
    assert "ReadSchema: struct<tweet_date:date,tweet_id:string,retweets:bigint,favorited:bigint,user_id:string>" in plan


def test_default_paths_have_no_python_udf(spark, sf001):
    for job in (jobs.score_posts, jobs.weekly_post_report, jobs.sentiment_regression, jobs.decode_post_messages,
                jobs.read_serving_cells, jobs.weekly_quote_report):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_pairs_have_no_cartesian_product(spark, sf001):
    plan = _plan(jobs.sentiment_returns(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_steps_of_influence_do_not_shuffle_the_mentions(spark, tmp_path):
    """Of a step's two joins, only what authors hold is dealt by source; the mentions stay where they are."""
    from tickerlens.operators import influence
    links = spark.range(50).selectExpr("string(id) source", "string(id * 7 % 50) target", "1L posts").filter("source != target")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shares = influence.mention_shares(links)
    try:
        influence.pass_on(shares, None).write.parquet(f"{tmp_path}/held")
        plan = _plan(influence.pass_on(shares, spark.read.parquet(f"{tmp_path}/held")))
        outside = [line for line in plan.split("InMemoryRelation")[0].splitlines() if "Exchange hashpartitioning(source" in line]
        assert len(outside) <= 1
        assert plan.count("InMemoryTableScan") == 1
    finally:
        shares.unpersist()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_rollups_aggregate_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.posts_alltime(spark, sf001))
    assert plan.count("HashAggregate") >= 4


def test_cleaning_stays_linear_under_filters_and_explode(spark, sf001):
    from pyspark.sql import functions as F
    from tickerlens.functions.text import clean_text
    from tickerlens.operators.sentiment import sentence_sentiments
    posts = spark.read.parquet(f"{sf001}/posts.parquet")
    filtered = posts.select(clean_text(F.col("text")).alias("c")).filter(F.col("c") != "")
    for df in (filtered, sentence_sentiments(posts)):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") <= 40
