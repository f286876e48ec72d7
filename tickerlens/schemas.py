"""Schemas of the wire messages, master tables, payloads and serving rows."""

from pyspark.sql import types as T

# Wire order of a post message and of a quote message; messages are written in exactly this order.
POST_WIRE_FIELDS = ["created_at", "created_at_day", "id_str", "text", "retweeted_count", "favorite_count", "user_id"]
QUOTE_WIRE_FIELDS = ["ticker", "date", "day_open", "day_high", "day_low", "day_close", "day_volume", "received"]

CORRUPT = "_corrupt_record"

POST_WIRE = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("created_at_day", T.StringType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("retweeted_count", T.LongType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("user_id", T.StringType()),
])

QUOTE_WIRE = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("day_open", T.DoubleType()),
    T.StructField("day_high", T.DoubleType()),
    T.StructField("day_low", T.DoubleType()),
    T.StructField("day_close", T.DoubleType()),
    T.StructField("day_volume", T.LongType()),
    T.StructField("received", T.DoubleType()),
])

POST_MASTER = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("tweet_date", T.DateType()),
    T.StructField("tweet_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("retweets", T.LongType()),
    T.StructField("favorited", T.LongType()),
    T.StructField("user_id", T.StringType()),
])

QUOTE_MASTER = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("trading_day", T.DateType()),
    T.StructField("day_open", T.DoubleType()),
    T.StructField("day_high", T.DoubleType()),
    T.StructField("day_low", T.DoubleType()),
    T.StructField("day_close", T.DoubleType()),
    T.StructField("day_volume", T.LongType()),
    T.StructField("received", T.DoubleType()),
])

# A topic as landed on storage: one message per row with its offset and arrival time.
TOPIC = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

STATUS_POLL = T.StructType([
    T.StructField("poll_ts", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("user", T.StructType([
        T.StructField("id_str", T.StringType()),
        T.StructField("screen_name", T.StringType()),
    ])),
])

LIVE_QUOTE = T.StructType([
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("closeTime", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("latestVolume", T.LongType()),
])

# Measures of the serving rows, in display order.
POST_MEASURES = ["count_tweets", "sum_retweets", "sum_favorited", "sum_sentiment"]
SPEED_POST_DATES = ["min_date", "max_date"]
QUOTE_MEASURES = ["count_trading_days", "sum_day_open", "max_day_high", "min_day_low",
                  "sum_day_close", "sum_day_change", "sum_day_volume"]

# Stores of the serving layer and the key each one holds.
POST_STORES = ["batch_posts", "speed_posts"]
QUOTE_STORES = ["batch_quotes", "speed_quotes"]
