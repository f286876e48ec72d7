"""Decoding and encoding of wire messages: accept/reject rules, completeness and round trips."""

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tickerlens.schemas import POST_MASTER, QUOTE_MASTER, TOPIC
from tickerlens.sources import messages as M

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)

# Made-up messages exercising each decoding rule.
POST_CASES = [
    ('{"created_at": "a", "created_at_day": "2025-02-21", "id_str": "1", "text": "hi", '
     '"retweeted_count": 1, "favorite_count": 2, "user_id": "9"}', True),
    ('{"id_str": "2", "retweeted_count": "3"}', False),
    ('{"id_str": "3", "favorite_count": 3.0}', False),
    ('{"id_str": "4", "created_at_day": "2025-02-30", "lang": "en", "source": {"x": 1}}', True),
    ('{"id_str": "5", "created_at_day": "02/28/2025", "retweeted_count": null}', True),
    ('{"id_str": "7"}] [{"id_str": "8"}', False), ('{"id_str": "7"} {"id_str": "8"}', False), ('{"id_str": "7"},{"id_str": "8"}', False),
    (' {"id_str": "9", "text": "a ], [ \\" b"}\n', True),
    ('', False), ('not json', False), ('{"create', False), ('[{"id_str": "6"}]', False),
]

QUOTE_CASES = [
    ('{"ticker": "QZX", "date": "20250228", "day_open": 1, "day_close": NaN, "day_volume": 5, "received": 1.5}', True),
    ('{"ticker": "a", "day_volume": "1234"}', False),
    ('{"ticker": "a", "day_volume": 1234.0}', False),
    ('{"ticker": "a", "day_close": "NaN"}', False),
    ('{"ticker": "a", "day_open": "12.5"}', False),
    ('{"ticker": "a", "exchange": "x", "date": "2025-02-27"}', True),
    ('{"ticker": "a"}] [{"ticker": "b"}', False),
    ('{"ticker": "a", "extra": {"day_open": "x"}}', True),
    ('{"ticker": "a", "extra": {"day_open": "x"}, "received": "1.5"}', False),
    ('{"ticker": "a", "note": "\\"day_open\\": \\"x", "day_low": -Infinity}', True),
    ('', False), ('not json', False),
]


def _topic(spark, cases):
    return spark.createDataFrame([(i, T0, v) for i, (v, _) in enumerate(cases)], TOPIC)


def test_post_accept_and_reject_rules(spark):
    topic = _topic(spark, POST_CASES)
    accepted = {r.msg_id for r in M.decode_posts(topic).collect()}
    rejected = {r.msg_id for r in M.post_rejects(topic).collect()}
    assert accepted == {i for i, (_, ok) in enumerate(POST_CASES) if ok}
    assert rejected == {i for i, (_, ok) in enumerate(POST_CASES) if not ok}
    days = {r.msg_id: r.tweet_date for r in M.decode_posts(topic).collect()}
    assert days[0] == dt.date(2025, 2, 21) and days[3] is None and days[4] is None


def test_quote_accept_and_reject_rules(spark):
    topic = _topic(spark, QUOTE_CASES)
    accepted = {r.msg_id: r for r in M.decode_quotes(topic).collect()}
    assert set(accepted) == {i for i, (_, ok) in enumerate(QUOTE_CASES) if ok}
    assert accepted[0].ticker == "QZX" and accepted[0].trading_day is None and accepted[0].day_close != accepted[0].day_close
    assert M.quote_rejects(topic).count() == sum(1 for _, ok in QUOTE_CASES if not ok)


def test_every_feed_message_is_decoded_or_rejected_once(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/post_feed.parquet")
    ids = feed.select("msg_id")
    both = M.decode_posts(feed).select("msg_id").unionByName(M.post_rejects(feed).select("msg_id"))
    assert both.count() == ids.count() == both.distinct().count()


texts = st.one_of(st.none(), st.text(max_size=40))
counters = st.one_of(st.none(), st.integers(min_value=-2**63, max_value=2**63 - 1))
days = st.one_of(st.none(), st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2999, 12, 31)))
prices = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(texts, days, texts, texts, counters, counters, texts), min_size=1, max_size=8))
def test_post_encoding_round_trips(spark, rows):
    df = spark.createDataFrame(rows, POST_MASTER)
    msgs = M.encode_posts(df).select(F.monotonically_increasing_id().alias("msg_id"),
                                     F.current_timestamp().alias("landed_at"), "value")
    back = M.decode_posts(msgs).drop("msg_id", "landed_at")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(texts, days, prices, prices, prices, prices, counters, prices), min_size=1, max_size=8))
def test_quote_encoding_round_trips(spark, rows):
    df = spark.createDataFrame(rows, QUOTE_MASTER)
    msgs = M.encode_quotes(df).select(F.monotonically_increasing_id().alias("msg_id"),
                                      F.current_timestamp().alias("landed_at"), "value")
    back = M.decode_quotes(msgs).drop("msg_id", "landed_at")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_encoded_keys_in_wire_order_with_nulls(spark):
    df = spark.createDataFrame([(None, None, None, None, None, None, None)], POST_MASTER)
    assert M.encode_posts(df).first().value == (
        '{"created_at":null,"created_at_day":null,"id_str":null,"text":null,'
        '"retweeted_count":null,"favorite_count":null,"user_id":null}')


def test_special_prices_round_trip_as_bare_tokens(spark):
    df = spark.createDataFrame([("a", dt.date(2025, 1, 1), float("nan"), float("inf"), float("-inf"), 1.5, 3, 1.0)],
                               QUOTE_MASTER)
    value = M.encode_quotes(df).first().value
    assert '"day_open":NaN' in value and '"day_high":Infinity' in value and '"day_low":-Infinity' in value
    msgs = M.encode_quotes(df).select(F.lit(1).cast("long").alias("msg_id"), F.current_timestamp().alias("landed_at"),
                                      "value")
    back = M.decode_quotes(msgs).first()
    assert back.day_open != back.day_open and back.day_high == float("inf") and back.day_low == float("-inf")
