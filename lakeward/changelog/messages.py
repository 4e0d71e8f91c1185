"""Parse raw JSON CDC messages with an explicit schema. Malformed payloads never fail the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    ifnull,
    lit,
    schema_of_variant,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType, VariantType

from lakeward.changelog.rows import AFTER_KIND_BY_OP, BEFORE_KIND_BY_OP
from lakeward.entities import BIGINT, DOUBLE, MESSAGE_SCHEMA, TEXT, Entity, schema_of
from lakeward.functions.times import from_wall_micros

REJECTED_MESSAGE_SCHEMA = schema_of(MESSAGE_SCHEMA, reason=TEXT)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_messages(entity: Entity, messages: DataFrame) -> DataFrame:
    """Add ``seq``, ``op`` and the image fields to each message, or a rejection ``reason`` if it is invalid.

    A valid payload is a single JSON object with an integer ``seq``, a known ``op`` and an image (``before``
    for deletes, otherwise ``after``) with a string key. Timestamps are wall-clock microseconds since 1970;
    any 64-bit integer is accepted. All parsed columns are null for invalid messages.
    """
    # Using a generator stops the optimizer from repeating the parse in every filter that references its result.
    parsed = messages.select(
        "*", explode(array(_parse_with_sentinel(entity))).alias("_values")
    )
    values = col("_values")
    has_valid_sentinel = (size(values) == 2) & (
        get(values, 1)["seq"] == xxhash64("payload")
    )
    unwrapped = parsed.withColumn("_message", when(has_valid_sentinel, get(values, 0)))

    message = col("_message")
    image = when(message["op"] == "d", message["before"]).otherwise(message["after"])
    reason = (
        when(message.isNull(), "not_a_json_object")
        .when(message["seq"].isNull(), "missing_seq")
        .when(
            ~ifnull(message["op"], lit("")).isin(*BEFORE_KIND_BY_OP, *AFTER_KIND_BY_OP),
            "unknown_op",
        )
        .when(image.isNull(), "missing_image")
        .when(
            ~schema_of_variant(image[entity.key]).eqNullSafe("STRING"),
            f"missing_{entity.key}",
        )
    )
    change = struct(
        message["seq"].alias("seq"), message["op"].alias("op"), image.alias("image")
    )
    validated = unwrapped.withColumn("reason", reason).withColumn(
        "_change", when(col("reason").isNull(), change)
    )
    fields = (
        _cast_field(entity, name, col(f"_change.image.{name}")).alias(name)
        for name in entity.columns
    )
    return validated.select(
        *messages.columns, "reason", "_change.seq", "_change.op", *fields
    )


def _parse_with_sentinel(entity: Entity) -> Column:
    """Parse ``[payload, {"seq": hash of payload}]``, where the second element is a sentinel.

    Spark stops reading after the first JSON value, so it would otherwise accept trailing garbage. The sentinel
    is reached only if the payload is exactly one value, and can't be forged because no payload contains its own hash.
    """
    wrapped = concat(
        lit("["),
        "payload",
        lit(',{"seq":'),
        xxhash64("payload").cast("string"),
        lit("}]"),
    )
    return from_json(wrapped, ArrayType(_envelope_schema(entity)), _STRICT_JSON)


def _envelope_schema(entity: Entity) -> StructType:
    """Build the schema used to parse a CDC envelope.

    The key is read as a variant because a string field would silently accept a number. Doubles are read as
    strings because JSON has no literals for infinity and NaN, so those values arrive quoted.
    """
    types = {
        field.name: TEXT if field.dataType == DOUBLE else field.dataType
        for field in entity.schema
    }
    image_schema = schema_of(
        **types
        | dict.fromkeys(entity.time_columns, BIGINT)
        | {entity.key: VariantType()}
    )
    return schema_of(seq=BIGINT, op=TEXT, before=image_schema, after=image_schema)


def _cast_field(entity: Entity, name: str, value: Column) -> Column:
    if name in entity.time_columns:
        return from_wall_micros(value)
    return value.try_cast(entity.schema[name].dataType)
