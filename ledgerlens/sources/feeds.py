"""Landed feed replies: refusal reasons, typed trade and order rows, bad rows.

A reply is accepted unless (first reason that applies):

``unregistered_account``  the polled account is not in ``traders``;
``http_error``            status outside 200-299;
``no_body``               body is null;
``bad_xml``               body is not well-formed XML;
``no_result``             the root element has no ``result`` child;
``no_rowset``             ``result`` has no ``rowset`` child.

The root tag is never checked.  Rows are the ``row`` elements of the first
``rowset`` under ``result``; ``pos`` is a row's 0-based place there.  All XML
work runs in the JVM through ``from_xml`` with a declared schema; attribute
text is kept exactly (``ignoreSurroundingSpaces`` off) and validated with
column expressions, so no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.codes import decode_order_side, decode_trade_side

TRADE_FEED = "WalletTransactions"
ORDER_FEED = "MarketOrders"

# Attributes read from each feed's rows, in the order their values are checked.
TRADE_ATTRIBUTES = ["transactionID", "transactionDateTime", "quantity", "typeID", "price",
                    "clientName", "stationID", "transactionType"]
ORDER_ATTRIBUTES = ["orderID", "issued", "typeID", "price", "bid", "stationID", "range",
                    "volEntered", "volRemaining", "orderState"]

ROW_TYPE = T.StructType([T.StructField("_" + a, T.StringType())
                     for a in dict.fromkeys(TRADE_ATTRIBUTES + ORDER_ATTRIBUTES)])
_BODY = T.StructType([
    T.StructField("result", T.StructType([
        T.StructField("rowset", T.ArrayType(T.StructType([
            T.StructField("row", T.ArrayType(ROW_TYPE))])))])),
    T.StructField("_corrupt_record", T.StringType()),
])
_XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
                "ignoreSurroundingSpaces": "false"}

_INT_TEXT = r"^[+-]?[0-9]+\z"
_DEC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_TS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


# A document whose root ends with the only end tag of its name, or is an empty tag; comments may follow.
# The name is taken whole (++): tried at every shorter length, each would cost one more search through the body.
_PROLOG = r"(?s)\A\s*(?:<\?.*?\?>\s*|<!.*?>\s*)*<([^\s/>!?]++)"
_PLAIN_ROOT = _PROLOG + r"(?:\s[^>]*)?(?:/>|(?<!/)>.*</\1\s*>)\s*(?:(?:<!--.*?-->|<\?.*?\?>)\s*)*\z"
_TWO_ENDS = _PROLOG + r".*</\1\s*>.*</\1\s*>"
# Declarations can only stand before the root.
_DECLARATIONS = r"(?s)\A(?:<\?xml\s.*?\?>)?(?:\s|<!--.*?-->)*(?:<!DOCTYPE[^>\[]*>)?"
# XML tells names apart by case, the parser doesn't.  These patterns find the names that differ from those that count in case alone:
# of elements, and of attributes, which stand after "<row" or the quote that ends the attribute before.
_ATTRIBUTES = "|".join(dict.fromkeys(TRADE_ATTRIBUTES + ORDER_ATTRIBUTES))
_OTHER_CASE = [r"(</?)(?!(?:result|rowset|row)[\s/>])(?i:(result|rowset|row))(?=[\s/>])",
               rf"((?:<row|[\"'])\s+)(?!(?:{_ATTRIBUTES})[\s=])(?i:({_ATTRIBUTES}))(?=\s*=)"]
# Found wherever one of them is, at times elsewhere, too, but searched for faster than both: names are told apart by their
# first letter, and most places in a reply are passed over at that letter.
_BY_LETTER = {first: [n[1:] for n in ["result", "rowset", "row", *_ATTRIBUTES.split("|")] if n[0] == first]
              for first in dict.fromkeys("r" + "".join(a[0] for a in _ATTRIBUTES.split("|")))}
_NAMES = "(?:" + "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in _BY_LETTER.items()) + r")[\s/>=]"
_MAYBE_OTHER_CASE = r"[ \t\n\x0B\f\r</]" rf"(?=(?i:[{''.join(_BY_LETTER)}]))(?!{_NAMES})(?i:{_NAMES})"


def _exact_names(body: Column) -> Column:
    """The body with all names changed that only look like those that count."""
    exact = body
    for pattern in _OTHER_CASE:
        exact = F.regexp_replace(exact, pattern, "$1other-$2")
    return F.when(body.rlike(_MAYBE_OTHER_CASE), exact).otherwise(body)


def _one_root(body: Column) -> Column:
    """False if anything but comments, instructions and white space follows the root element.

    ``from_xml`` stops reading at the root's end.  Where a pattern can't tell,
    the body is parsed once more within an element of its own.
    """
    inside = F.concat(F.lit("<landed_reply>"), F.regexp_replace(body, _DECLARATIONS, ""), F.lit("</landed_reply>"))
    well_formed = F.from_xml(inside, "none string, _corrupt_record string", _XML_OPTIONS)["_corrupt_record"].isNull()
    alone = F.xpath_boolean(inside, F.lit("count(/*/*) = 1 and not(/*/text()[normalize-space()])"))
    end = F.concat(F.lit("</"), F.regexp_extract(body, _PROLOG, 1))
    one_end = F.call_function("substring_index", body, end, F.lit(2)) == body
    return (F.when(body.rlike(_PLAIN_ROOT) & (one_end | ~body.rlike(_TWO_ENDS)), F.lit(True))
            .when(body.contains("landed_reply>"), F.lit(False)).when(well_formed, alone).otherwise(F.lit(False)))


def _computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with ``value`` in the new column ``name``.

    Spark copies a plain column's expression into every filter that uses it, and computes it there again.
    It doesn't do so with the elements of an array.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def classify_responses(responses: DataFrame, traders: DataFrame, parse_tasks: int | None = None) -> DataFrame:
    """Every reply with ``reason`` (null when accepted) and its parsed ``rows``.

    Parsing costs more than moving the text, so replies are dealt to
    ``parse_tasks`` tasks first (the session's number of shuffle partitions by
    default), however many files they came in.

    ``traders`` is reduced to its distinct account ids before the join, so the
    lookup side is one row per registered account.
    """
    tasks = parse_tasks or int(responses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    registered = traders.select("character_id").where(F.col("character_id").isNotNull()).distinct() \
        .withColumn("_registered", F.lit(True))
    # Dealt after the join: if that moves replies by account, a busy account's replies are still parsed by many tasks.
    r = responses.join(registered, "character_id", "left").repartition(tasks, "response_id")
    parsed = F.when(F.col("body").isNotNull(), F.from_xml(_exact_names(F.col("body")), _BODY, _XML_OPTIONS))
    r = _computed_once(r, "_doc", parsed)
    doc = F.col("_doc")
    reason = (F.when(F.col("_registered").isNull(), F.lit("unregistered_account"))
              .when(~F.coalesce(F.col("http_status").between(200, 299), F.lit(False)), F.lit("http_error"))
              .when(F.col("body").isNull(), F.lit("no_body"))
              .when(doc.isNull() | doc["_corrupt_record"].isNotNull() | ~_one_root(F.col("body")), F.lit("bad_xml"))
              .when(doc["result"].isNull(), F.lit("no_result"))
              .when(F.coalesce(F.size(doc["result"]["rowset"]) < 1, F.lit(True)), F.lit("no_rowset")))
    rows = F.get(doc["result"]["rowset"], 0)["row"]
    return _computed_once(r, "reason", reason).select(
        "response_id", "character_id", "feed", "observed_at", "http_status", "reason",
        F.when(F.col("reason").isNull(), rows).alias("rows"))


def feed_rejects(classified: DataFrame) -> DataFrame:
    """Refused replies with the reason (accepted replies give no row)."""
    return classified.where(F.col("reason").isNotNull()).select(
        "response_id", "character_id", "feed", "observed_at", "reason")


def _raw_rows(classified: DataFrame, feed: str) -> DataFrame:
    """One row per ``row`` element of accepted replies of ``feed``, with its position."""
    acc = classified.where(F.col("reason").isNull() & (F.col("feed") == feed))
    return acc.select("response_id", "character_id", "observed_at",
                      F.posexplode(F.col("rows")).alias("pos", "r"))


def _attr(name: str) -> Column:
    return F.col("r")["_" + name]


def _int_value(name: str, kind: str) -> Column:
    """An integer attribute; null if it is missing or bad."""
    raw = _attr(name)
    return F.when(raw.rlike(_INT_TEXT), raw.try_cast(kind))


def _price_value(name: str) -> Column:
    """Price rounded half away from zero to cents; bad if not a number or too large."""
    raw = _attr(name)
    return F.when(raw.rlike(_DEC_TEXT), raw.try_cast(T.DecimalType(38, 2)).try_cast(T.DecimalType(15, 2)))


def _time_value(name: str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` as TIMESTAMP_NTZ; bad if the text or the date is invalid."""
    raw = _attr(name)
    return F.when(raw.rlike(_TS_TEXT), raw.try_cast("timestamp_ntz"))


def _typed(raw: DataFrame, spec: list[tuple[str, str, Column]], never_bad: set[str], id_attr: str) -> DataFrame:
    """Attach typed values, the violation reason, attribute and raw text.

    An attribute that is there but has no typed value is bad, except for those in ``never_bad``.
    """
    raw = _computed_once(raw, "typed", F.struct(*[value.alias(col) for _, col, value in spec]))
    checks = [(attr, _attr(attr).isNotNull() & F.col("typed")[col].isNull()) for attr, col, _ in spec if attr not in never_bad]
    first_bad = F.coalesce(*[F.when(bad, F.lit(attr)) for attr, bad in checks])
    first_raw = F.coalesce(*[F.when(bad, _attr(attr)) for attr, bad in checks])
    missing = _attr(id_attr).isNull()
    return raw.select(
        "response_id", "pos", "observed_at", "character_id", "typed.*",
        F.when(missing, F.lit("missing_id")).when(first_bad.isNotNull(), F.lit("bad_value")).alias("_reason"),
        F.when(missing, F.lit(id_attr)).otherwise(first_bad).alias("_attribute"),
        F.when(missing, F.lit(None).cast("string")).otherwise(first_raw).alias("_raw"))


def _trade_spec():
    return [
        ("transactionID", "transaction_id", _int_value("transactionID", "bigint")),
        ("transactionDateTime", "transaction_date", _time_value("transactionDateTime")),
        ("quantity", "quantity", _int_value("quantity", "int")),
        ("typeID", "type_id", _int_value("typeID", "bigint")),
        ("price", "price", _price_value("price")),
        ("clientName", "client_name", _attr("clientName")),
        ("stationID", "station_id", _int_value("stationID", "int")),
        ("transactionType", "transaction_type", decode_trade_side(_attr("transactionType"))),
    ]


def _order_spec():
    return [
        ("orderID", "order_id", _int_value("orderID", "bigint")),
        ("issued", "issued_date", _time_value("issued")),
        ("typeID", "type_id", _int_value("typeID", "bigint")),
        ("price", "price", _price_value("price")),
        ("bid", "order_type", decode_order_side(_attr("bid"))),
        ("stationID", "station_id", _int_value("stationID", "int")),
        ("range", "range", _int_value("range", "int")),
        ("volEntered", "vol_entered", _int_value("volEntered", "int")),
        ("volRemaining", "vol_remaining", _int_value("volRemaining", "int")),
        ("orderState", "order_state", _int_value("orderState", "int")),
    ]


def typed_trade_rows(classified: DataFrame) -> DataFrame:
    return _typed(_raw_rows(classified, TRADE_FEED), _trade_spec(), {"transactionType"}, "transactionID")


def typed_order_rows(classified: DataFrame) -> DataFrame:
    return _typed(_raw_rows(classified, ORDER_FEED), _order_spec(), {"bid"}, "orderID")


TRADE_ROW_COLUMNS = ["response_id", "pos", "observed_at", "transaction_id", "character_id",
                     "transaction_date", "quantity", "type_id", "price", "client_name", "station_id",
                     "transaction_type"]
ORDER_ROW_COLUMNS = ["response_id", "pos", "observed_at", "order_id", "character_id", "issued_date",
                     "type_id", "price", "order_type", "station_id", "range", "vol_entered",
                     "vol_remaining", "order_state"]


def parse_trade_rows(classified: DataFrame) -> DataFrame:
    """Typed trade rows of accepted replies, repeats kept, bad rows left out."""
    return typed_trade_rows(classified).where(F.col("_reason").isNull()).select(*TRADE_ROW_COLUMNS)


def parse_order_rows(classified: DataFrame) -> DataFrame:
    """Typed order snapshots of accepted replies, repeats kept, bad rows left out."""
    return typed_order_rows(classified).where(F.col("_reason").isNull()).select(*ORDER_ROW_COLUMNS)


def _bad(typed: DataFrame, feed: str) -> DataFrame:
    return typed.where(F.col("_reason").isNotNull()).select(
        "response_id", "pos", F.lit(feed).alias("feed"), F.col("_reason").alias("reason"),
        F.col("_attribute").alias("attribute"), F.col("_raw").alias("raw_value"))


def row_violations(classified: DataFrame) -> DataFrame:
    """Rows of accepted replies that cannot be stored: missing id or a value that does not fit."""
    return _bad(typed_trade_rows(classified), TRADE_FEED).unionByName(
        _bad(typed_order_rows(classified), ORDER_FEED))
