"""Message payload parsers. Each supports batch and streaming input and retains malformed messages.

``keep`` lists the message columns, such as ``msg_offset``, to pass through to the output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.json_text import (
    members_from_first_literal,
    parse_object,
    replace_bare_literals,
)
from millrace.functions.numbers import finite_or_null, to_decimal, to_integer
from millrace.operators.frames import prevent_filter_pushdown, filter_not_null
from millrace.schemas import (
    ENERGY_PAYLOAD,
    FLOAT,
    INT,
    PARSED_ENERGY,
    TEXT,
    WATCH_PAYLOAD,
    WEATHER_PAYLOAD,
    make_struct_type,
    get_weather_column_name,
)

MESSAGE_ID_COLUMNS = ("msg_partition", "msg_offset")

# Subset of the weather response used by the streaming jobs.
_POLL_SCHEMA = make_struct_type(
    location=make_struct_type(name=TEXT, localtime_epoch=INT),
    current=make_struct_type(temp_f=FLOAT, humidity=FLOAT, pressure_in=FLOAT),
)


def key_text() -> Column:
    """Decode the message key as a UTF-8 string."""
    return F.col("msg_key").cast("string")


def value_text() -> Column:
    """Decode the message value as a UTF-8 string."""
    return F.col("msg_value").cast("string")


def raw_energy_field(field_name: str) -> Column:
    """Extract a raw string field from a meter message, or null if it has too few fields."""
    return _split_csv_fields(ENERGY_PAYLOAD)[field_name]


def filter_by_key(messages: DataFrame, key: str) -> DataFrame:
    """Filter messages by exact key match before any value is parsed."""
    return messages.filter(F.col("msg_key") == F.lit(key.encode()))


def parse_watch(messages: DataFrame, *keep: str) -> DataFrame:
    """Parse each message into a watch event of raw string fields. Missing fields are null."""
    fields = _split_csv_fields(WATCH_PAYLOAD)
    columns = [column.alias(name) for name, column in fields.items()]
    return prevent_filter_pushdown(
        messages.select(*keep, key_text().alias("user_key"), *columns)
    )


def parse_energy(
    messages: DataFrame, *keep: str, only: Sequence[str] = tuple(PARSED_ENERGY.names)
) -> DataFrame:
    """Parse each meter message into the typed columns in ``only``. Unparseable fields are null."""
    fields = _split_csv_fields(ENERGY_PAYLOAD)
    typed_columns = {
        "meter_key": key_text(),
        "read_time": to_integer(fields["read_time"]),
        "usage_kwh": to_decimal(fields["usage_kwh"], "float"),
        "user_id": to_integer(fields["user_id"], "bigint"),
        "meter_location": fields["meter_location"],
    }
    return prevent_filter_pushdown(
        messages.select(*keep, *(typed_columns[name].alias(name) for name in only))
    )


def parse_weather(messages: DataFrame, *keep: str) -> DataFrame:
    """Parse each weather message into a flattened row of 24 columns.

    Many pollers send a Python dict literal instead of JSON. These responses are parsed up to the
    first unquoted ``None``, ``True`` or ``False``, retaining any object that is complete by that
    point. For any other malformed response, all parsed columns except the key are null.
    """
    responses = messages.withColumn("text", replace_bare_literals(value_text())).select(
        *keep,
        key_text().alias("city_key"),
        parse_object(F.col("text"), WEATHER_PAYLOAD).alias("reply"),
        members_from_first_literal(value_text()).alias("lost"),
    )
    sections = {
        name: F.when(~F.array_contains("lost", name), F.col(f"reply.{name}"))
        for name in WEATHER_PAYLOAD.names
    }
    return (
        prevent_filter_pushdown(responses)
        .withColumns(sections)
        .select(*keep, "city_key", *_flatten_weather_columns())
    )


def parse_strict_weather(messages: DataFrame, *keep: str) -> DataFrame:
    """Parse like ``parse_weather``, without partially recovering responses with Python literals."""
    sections = _parse_responses(messages, WEATHER_PAYLOAD, keep).select(
        *keep, "city_key", "reply.*"
    )
    return sections.select(*keep, "city_key", *_flatten_weather_columns())


def parse_polls(messages: DataFrame, *keep: str) -> DataFrame:
    """Parse the core weather fields and add ``well_formed`` and ``has_location`` flags."""
    measures = _POLL_SCHEMA["current"].dataType.names
    return _parse_responses(messages, _POLL_SCHEMA, keep).select(
        *keep,
        "city_key",
        F.isnotnull("reply").alias("well_formed"),
        F.isnotnull("reply.location").alias("has_location"),
        F.col("reply.location.name").alias("city_name"),
        "reply.location.localtime_epoch",
        *(
            finite_or_null(F.col(f"reply.current.{name}")).alias(name)
            for name in measures
        ),
    )


def parse_valid_polls(messages: DataFrame, *keep: str) -> DataFrame:
    """Return the well-formed weather responses with a non-null timestamp and temperature."""
    polls = filter_not_null(parse_polls(messages, *keep), "localtime_epoch", "temp_f")
    return polls.drop("well_formed", "has_location")


PARSERS = {
    "watch": parse_watch,
    "energy": parse_energy,
    "weather": parse_weather,
    "strict_weather": parse_strict_weather,
}


def _split_csv_fields(field_names: tuple[str, ...]) -> dict[str, Column]:
    """Split the message value on commas into named columns. The format does not support quoting."""
    fields = F.split(value_text(), ",")
    return {name: F.get(fields, index) for index, name in enumerate(field_names)}


def _parse_responses(
    messages: DataFrame, schema: StructType, keep: tuple[str, ...]
) -> DataFrame:
    response = parse_object(value_text(), schema).alias("reply")
    return prevent_filter_pushdown(
        messages.select(*keep, key_text().alias("city_key"), response)
    )


def _flatten_weather_columns() -> list[Column]:
    """Flatten the ``location`` and ``current`` structs, aliasing fields to table column names."""
    columns = []
    for section in WEATHER_PAYLOAD:
        for field in section.dataType:
            column = F.col(f"{section.name}.{field.name}")
            column = finite_or_null(column) if field.dataType == FLOAT else column
            columns.append(column.alias(get_weather_column_name(field.name)))
    return columns
