"""Explicit schemas for the messages, their payloads and the landing tables.

Readers always pass one of these. Schema inference would require an extra scan, widen the types
and drop any column that happens to be all null.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()


def make_struct_type(**columns: DataType) -> StructType:
    """Build a ``StructType`` of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MESSAGES = make_struct_type(
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    topic=TEXT,
    msg_partition=LONG,
    msg_offset=LONG,
    msg_timestamp=TimestampType(),
    timestamp_type=INT,
)

# Field names of the two comma-separated payloads, in wire order.
WATCH_PAYLOAD = ("event_time", "category", "watch_time", "liked")
ENERGY_PAYLOAD = ("read_time", "user_id", "usage_kwh", "meter_location")

# Subset of fields retained from the weather API response.
WEATHER_PAYLOAD = make_struct_type(
    location=make_struct_type(
        name=TEXT,
        region=TEXT,
        country=TEXT,
        lat=FLOAT,
        lon=FLOAT,
        tz_id=TEXT,
        localtime_epoch=INT,
        localtime=TEXT,
    ),
    current=make_struct_type(
        temp_c=FLOAT,
        temp_f=FLOAT,
        is_day=INT,
        wind_mph=FLOAT,
        wind_kph=FLOAT,
        wind_degree=FLOAT,
        wind_dir=TEXT,
        pressure_mb=FLOAT,
        pressure_in=FLOAT,
        precip_in=FLOAT,
        precip_mm=FLOAT,
        humidity=FLOAT,
        cloud=FLOAT,
        feelslike_c=FLOAT,
        feelslike_f=FLOAT,
    ),
)

_WEATHER_RENAMES = {
    "name": "city_name",
    "region": "region_name",
    "localtime": "local_time",
}
_WIDENED_TYPES = {INT: LONG, FLOAT: DOUBLE, TEXT: TEXT}


def get_weather_column_name(field_name: str) -> str:
    """Map a weather response field to its table column name."""
    return _WEATHER_RENAMES.get(field_name, field_name)


WEATHER_READINGS = make_struct_type(
    city_key=TEXT,
    **{
        get_weather_column_name(field.name): _WIDENED_TYPES[field.dataType]
        for section in WEATHER_PAYLOAD
        for field in section.dataType
    },
)

WATCH_EVENTS = make_struct_type(user_key=TEXT, **dict.fromkeys(WATCH_PAYLOAD, TEXT))

PARSED_ENERGY = make_struct_type(
    meter_key=TEXT, read_time=INT, usage_kwh=FLOAT, user_id=LONG, meter_location=TEXT
)

ENERGY_READINGS = make_struct_type(
    meter_key=TEXT, read_time=LONG, usage_kwh=DOUBLE, user_id=LONG, meter_location=TEXT
)

TABLE_SCHEMAS = {
    "watch_messages": MESSAGES,
    "energy_messages": MESSAGES,
    "weather_messages": MESSAGES,
    "watch_events": WATCH_EVENTS,
    "energy_readings": ENERGY_READINGS,
    "weather_readings": WEATHER_READINGS,
    "energy_lines": make_struct_type(file_name=TEXT, line_no=LONG, line_text=TEXT),
    "meters": make_struct_type(user_id=LONG, meter_location=TEXT),
}
