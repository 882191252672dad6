"""Transaction-topic messages: decode, classify, project and encode batches.

A message value is one JSON batch: an array of records, or a lone record
(a batch of one); ``[]`` is a valid empty batch.  Three record shapes
travel on the topic -- full, legacy and demo -- and all bind by key name to
one canonical record.  Each value is parsed once, into a VARIANT, which
both classifies the message and feeds the per-field extraction, so no
text is scanned twice and bad messages never raise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendflow.functions.json import is_number_text, whole_document
from spendflow.functions.rows import keep_if
from spendflow.functions.times import format_utc, parse_utc
from spendflow.schema import MONEY, RECORD_FIELDS

MESSAGE_KEY = ["topic", "partition", "offset"]

# Time formats of the three record shapes: full ``timestamp``, legacy
# C ``asctime`` (weekday dropped before parsing) and demo ``time`` of day.
FULL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ASCTIME_PARSE_FORMAT = "MMM d HH:mm:ss yyyy"
CLOCK_FORMAT = "HH:mm:ss"


def parsed(messages: DataFrame) -> DataFrame:
    """Add ``_doc`` (the parsed value), ``_elements`` and ``_kind``.

    ``_kind`` is ``records`` for an array whose elements are all objects
    (or empty) and for a lone object, ``not_json`` when the value does not
    parse, and ``not_records`` for other JSON.
    """
    doc = whole_document(messages, F.col("value"))
    as_array = F.try_variant_get(F.col("_doc"), "$", "array<variant>")
    elements = F.coalesce(as_array, F.when(is_object(F.col("_doc")), F.array(F.col("_doc"))))
    all_objects = F.forall(F.col("_elements"), is_object)
    kind = (
        F.when(F.col("_doc").isNull(), F.lit("not_json"))
        .when(F.col("_elements").isNotNull() & all_objects, F.lit("records"))
        .otherwise(F.lit("not_records"))
    )
    return messages.withColumn("_doc", doc).withColumn("_elements", elements).withColumn("_kind", kind)


def is_object(v: Column) -> Column:
    """Whether a variant holds a JSON object (cast to an empty struct, no field walk)."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def _field(e: Column, key: str) -> Column:
    return F.try_variant_get(e, f"$.{key}", "string")


def amount(e: Column) -> Column:
    """A record's amount: a JSON number or text that holds one; null for anything else."""
    text = _field(e, "amount")
    return F.when(is_number_text(text), text.try_cast(MONEY))


def _asctime(text: Column) -> Column:
    """Parse C ``asctime`` text such as 'Mon Mar  2 09:30:00 2026' as UTC."""
    no_weekday = F.regexp_replace(F.trim(text), r"^[A-Za-z]+\s+", "")
    return parse_utc(F.regexp_replace(no_weekday, r"\s+", " "), ASCTIME_PARSE_FORMAT)


def record_time(e: Column, message_time: Column) -> Column:
    """Event time of a record from whichever time key its shape carries."""
    full = parse_utc(_field(e, "timestamp"), FULL_TIME_FORMAT)
    legacy = _asctime(_field(e, "consume_time"))
    clock = _field(e, "time")
    demo = parse_utc(F.concat_ws(" ", format_utc(message_time, "yyyy-MM-dd"), clock), FULL_TIME_FORMAT)
    return F.coalesce(full, legacy, F.when(clock.isNotNull(), demo))


def bind_record(e: Column, message_time: Column) -> list[Column]:
    """Canonical fields of one record variant, bound by key name."""
    cols = [_field(e, k).alias(k) for k in RECORD_FIELDS]
    cols.append(amount(e).alias("amount"))
    cols.append(record_time(e, message_time).alias("ts"))
    return cols


DECODED_COLUMNS = MESSAGE_KEY + [
    "seq", "user_id", "name", "phone", "gender", "age_group", "city", "device",
    "goods_type", "amount", "payment", "action", "ts",
]


def decode_batches(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One canonical record per element of every readable message.

    Output: topic, partition, offset, seq (0-based position), the record
    fields and ts.  Unreadable messages give no rows; see ``bad_messages``.
    ``keep`` names extra message columns to carry along.
    """
    return decode_parsed(parsed(messages), keep)


def decode_parsed(parsed_messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``decode_batches`` for messages already passed through ``parsed``."""
    records = F.when(F.col("_kind") == "records", F.col("_elements"))
    exploded = parsed_messages.select(
        *MESSAGE_KEY, *keep, "timestamp", F.posexplode(records).alias("seq", "_e")
    )
    fields = bind_record(F.col("_e"), F.col("timestamp"))
    return exploded.select(*MESSAGE_KEY, *keep, F.col("seq").cast("long").alias("seq"), *fields).select(
        *DECODED_COLUMNS[:3], *keep, *DECODED_COLUMNS[3:]
    )


def bad_messages(messages: DataFrame) -> DataFrame:
    """Messages that are not a batch of records, with the reason why."""
    return bad_parsed(parsed(messages))


def bad_parsed(parsed_messages: DataFrame) -> DataFrame:
    """``bad_messages`` for messages already passed through ``parsed``."""
    columns = [F.col(c) for c in ("topic", "partition", "offset", "timestamp", "value")]
    return parsed_messages.select(keep_if(F.col("_kind") != "records", *columns, F.col("_kind").alias("reason")))


def project_spend_fields(decoded: DataFrame) -> DataFrame:
    """The four spend dimensions and the amount of each decoded record."""
    return decoded.select(*MESSAGE_KEY, "seq", "gender", "city", "goods_type", "payment", "amount")


ENCODED_FIELDS = [
    "user_id", "name", "gender", "age_group", "city", "device", "goods_type", "amount", "payment", "action",
]


def encode_batches(records: DataFrame) -> DataFrame:
    """One one-line JSON array message per batch, records in seq order.

    Exact repeated rows count once (``collect_set`` drops them while it
    aggregates, map-side).  Keys follow the full record shape; amount is a
    number with two decimals, timestamp is ``yyyy-MM-dd HH:mm:ss`` UTC,
    nulls are written as JSON null and non-ASCII text is not escaped.
    """
    record = F.struct(
        *[F.col(c) for c in ENCODED_FIELDS],
        format_utc(F.col("ts"), FULL_TIME_FORMAT).alias("timestamp"),
    )
    keyed = F.struct(F.col("seq").alias("seq"), record.alias("record"))
    batches = records.groupBy("batch_id").agg(F.array_sort(F.collect_set(keyed)).alias("_records"))
    body = F.transform(F.col("_records"), lambda r: r["record"])
    return batches.select(
        "batch_id",
        F.size("_records").cast("long").alias("records"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"),
    )


def spend_records(parsed_messages: DataFrame) -> Column:
    """Each message's records as an array of (gender, city, goods_type, payment, amount)."""
    return F.transform(
        F.col("_elements"),
        lambda e: F.struct(
            *[_field(e, k).alias(k) for k in ("gender", "city", "goods_type", "payment")],
            amount(e).alias("amount"),
        ),
    )
