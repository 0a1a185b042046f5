"""Parse the collector's raw log: one JSON object per line, with fields matching the event schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.schema import EVENTS, TIMESTAMP_TYPE

# ISO 8601 timestamp without a time zone, up to microsecond precision. Year 0000 is invalid.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"

_FIELDS = ", ".join(
    f"{name}: {sql_type}"
    for name, sql_type in (EVENTS.columns | {"ts": "string"}).items()
)
_ENVELOPE_SCHEMA = f"items array<struct<{_FIELDS}>>, damage string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_valid`` and the parsed event columns. Invalid lines get null event columns and never raise.

    A valid ``payload`` is exactly one JSON object with 64-bit integer ids, an event name and a valid
    timestamp. Unknown fields are ignored, and ``device`` and ``page`` are optional.

    Spark's parser ignores anything after the first JSON value. To detect trailing content, the payload is
    wrapped in an array and followed by a sentinel containing its hash, which must parse as the second element.
    """
    sentinel = F.xxhash64("payload")
    envelope = F.concat(
        F.lit('{"items":['),
        "payload",
        F.lit(',{"event_id":'),
        sentinel.cast("string"),
        F.lit("}]}"),
    )
    parsed = lines.withColumn(
        "_json", F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )

    raw_event = F.get("_json.items", 0)
    next_item = F.get("_json.items", 1)
    fields = {name: raw_event[name] for name in EVENTS.columns}
    fields["ts"] = F.when(
        raw_event["ts"].rlike(_TIMESTAMP_PATTERN),
        raw_event["ts"].try_cast(TIMESTAMP_TYPE),
    )
    is_valid = F.isnull("_json.damage") & next_item["event_id"].eqNullSafe(sentinel)
    for name in EVENTS.required:
        is_valid &= F.col(name).isNotNull()
    return (
        parsed.withColumns(fields)
        .withColumn("is_valid", is_valid)
        .select(
            *lines.columns,
            "is_valid",
            *(F.when(F.col("is_valid"), F.col(name)).alias(name) for name in fields),
        )
    )
