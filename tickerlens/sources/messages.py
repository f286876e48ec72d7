"""JSON wire messages: decoding topics into master rows and encoding rows back into messages.

Decoding is per message and JVM-side (``from_json`` with a fixed schema). A message is rejected when
it is not one JSON object or a typed field holds the wrong JSON type: a non-integer counter or
volume, or a string in a price field. Missing fields and JSON nulls give NULL; unknown fields are
ignored; a day that is not strict ``yyyy-MM-dd`` gives a NULL day and the row is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tickerlens.functions.dates import strict_iso_date
from tickerlens.schemas import CORRUPT, POST_WIRE, QUOTE_WIRE

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowNonNumericNumbers": "true"}
_WRITE_OPTIONS = {"ignoreNullFields": "false"}
_PRICE_FIELDS = ["day_open", "day_high", "day_low", "day_close", "received"]
# A JSON string after a price field's name ("day_close": "NaN", "day_open": "12.5"), at any depth; only such
# messages need a look at the types of their own fields.
_QUOTED_PRICE = r'"(?:' + "|".join(_PRICE_FIELDS) + r')"\s*:\s*"'


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


def _parsed(value: Column, schema: T.StructType) -> Column:
    return F.from_json(value, _with_corrupt(schema), _PARSE_OPTIONS)


def _is_object_text(value: Column) -> Column:
    """Exactly one JSON object, with JSON white space around it at most.

    It is read as the first element of an array that ends with a hash of the text, which no text can imitate:
    what closes the array early, or adds elements, moves the hash or loses it.
    """
    trimmed = F.btrim(value, F.lit(" \t\r\n"))
    array = F.from_json(F.concat(F.lit("["), value, F.lit(',"'), F.md5(value), F.lit('"]')), "array<string>", _PARSE_OPTIONS)
    alone = (F.size(array) == 2) & (F.get(array, F.lit(1)) == F.md5(value))
    return trimmed.startswith(F.lit("{")) & trimmed.endswith(F.lit("}")) & alone


def _has_text_price(value: Column) -> Column:
    """Whether a price field of the message itself is a string, which the parser could take for a number."""
    typed = F.from_json(value, ", ".join(f"{f} variant" for f in _PRICE_FIELDS), _PARSE_OPTIONS)
    is_text = [F.coalesce(F.schema_of_variant(typed[f]) == "STRING", F.lit(False)) for f in _PRICE_FIELDS]
    return F.when(value.rlike(_QUOTED_PRICE), F.array_contains(F.array(*is_text), True)).otherwise(F.lit(False))


def _post_ok(value: Column, parsed: Column) -> Column:
    return F.coalesce(_is_object_text(value) & parsed.isNotNull() & parsed[CORRUPT].isNull(), F.lit(False))


def _quote_ok(value: Column, parsed: Column) -> Column:
    return F.coalesce(_is_object_text(value) & parsed.isNotNull() & parsed[CORRUPT].isNull()
                      & ~_has_text_price(value), F.lit(False))


def _post_row(p: Column) -> list[Column]:
    return [p["created_at"].alias("created_at"), strict_iso_date(p["created_at_day"]).alias("tweet_date"),
            p["id_str"].alias("tweet_id"), p["text"].alias("text"), p["retweeted_count"].alias("retweets"),
            p["favorite_count"].alias("favorited"), p["user_id"].alias("user_id")]


def _quote_row(p: Column) -> list[Column]:
    return [p["ticker"].alias("ticker"), strict_iso_date(p["date"]).alias("trading_day"),
            p["day_open"].alias("day_open"), p["day_high"].alias("day_high"), p["day_low"].alias("day_low"),
            p["day_close"].alias("day_close"), p["day_volume"].alias("day_volume"), p["received"].alias("received")]


def classify_post_messages(messages: DataFrame) -> DataFrame:
    """Every message with ``_ok`` and its decoded master columns (NULL when rejected)."""
    p = _parsed(F.col("value"), POST_WIRE)
    return messages.select("msg_id", "landed_at", "value", _post_ok(F.col("value"), p).alias("_ok"), *_post_row(p))


def classify_quote_messages(messages: DataFrame) -> DataFrame:
    p = _parsed(F.col("value"), QUOTE_WIRE)
    return messages.select("msg_id", "landed_at", "value", _quote_ok(F.col("value"), p).alias("_ok"), *_quote_row(p))


def decode_posts(messages: DataFrame) -> DataFrame:
    """Accepted post messages as master rows, keeping ``msg_id`` and ``landed_at``."""
    return classify_post_messages(messages).filter("_ok").drop("_ok", "value")


def decode_quotes(messages: DataFrame) -> DataFrame:
    return classify_quote_messages(messages).filter("_ok").drop("_ok", "value")


def post_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, copied unchanged."""
    return classify_post_messages(messages).filter(~F.col("_ok")).select("msg_id", "landed_at", "value")


def quote_rejects(messages: DataFrame) -> DataFrame:
    return classify_quote_messages(messages).filter(~F.col("_ok")).select("msg_id", "landed_at", "value")


# ---------------------------------------------------------------- encoding

def post_wire_struct(posts: DataFrame) -> Column:
    """Master post columns under wire names, in wire order."""
    return F.struct(F.col("created_at").alias("created_at"),
                    F.date_format("tweet_date", "yyyy-MM-dd").alias("created_at_day"),
                    F.col("tweet_id").alias("id_str"), F.col("text").alias("text"),
                    F.col("retweets").alias("retweeted_count"), F.col("favorited").alias("favorite_count"),
                    F.col("user_id").alias("user_id"))


def quote_wire_struct(quotes: DataFrame) -> Column:
    return F.struct(F.col("ticker").alias("ticker"), F.date_format("trading_day", "yyyy-MM-dd").alias("date"),
                    *[F.col(c).alias(c) for c in ["day_open", "day_high", "day_low", "day_close", "day_volume",
                                                  "received"]])


def _unquote_specials(json_text: Column, fields: list[str]) -> Column:
    """Write NaN and infinities of numeric fields as bare tokens, which decoding reads as numbers."""
    out = json_text
    for f in fields:
        out = F.regexp_replace(out, F.lit(f'"{f}":"(NaN|Infinity|-Infinity)"'), F.lit(f'"{f}":$1'))
    return out


def encode_posts(posts: DataFrame, keep: Sequence[Column] = ()) -> DataFrame:
    """One JSON message per master row, every wire key present (NULL written as JSON null), and the columns to ``keep``."""
    return posts.select(F.to_json(post_wire_struct(posts), _WRITE_OPTIONS).alias("value"), *keep)


def encode_quotes(quotes: DataFrame, keep: Sequence[Column] = ()) -> DataFrame:
    """As ``encode_posts``, for daily bars."""
    raw = F.to_json(quote_wire_struct(quotes), _WRITE_OPTIONS)
    return quotes.select(_unquote_specials(raw, _PRICE_FIELDS).alias("value"), *keep)


