"""Helpers for building small tables, topics and DataFrames from Python rows."""

import json
import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.plans.defaults import USAGE_CITY
from millrace.schemas import TABLE_SCHEMAS

# Midnight UTC on Sunday, 6 November 2022, the day daylight saving time ends in North America.
T0 = 1667692800


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema; omitted columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each named table in a data folder."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        temp_path = table_dir / "_unfinished"
        pq.write_table(
            pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name])),
            temp_path,
        )
        temp_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def make_message(
    key: str | None,
    value: str | None,
    offset: int = 0,
    arrival: float = T0,
    partition: int = 0,
) -> dict:
    """Build a row for a message table."""
    return {
        "msg_key": None if key is None else key.encode(),
        "msg_value": None if value is None else value.encode(),
        "topic": "test",
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_timestamp": datetime.fromtimestamp(arrival, UTC),
        "timestamp_type": 1,
    }


def make_weather_response(
    localtime_epoch: object,
    temp_f: object,
    name: str | None = "Veltara",
    **current: object,
) -> str:
    """Build a weather API response as strict JSON."""
    location = {"name": name, "localtime_epoch": localtime_epoch}
    return json.dumps({"location": location, "current": {"temp_f": temp_f, **current}})


def make_reading(
    read_time: int | None,
    usage: float | None,
    meter: str | None = "7",
    location: str | None = "Veltara",
    user_id: int | None = 7,
) -> dict:
    """Build an ``energy_readings`` row."""
    return {
        "meter_key": meter,
        "read_time": read_time,
        "usage_kwh": usage,
        "user_id": user_id,
        "meter_location": location,
    }


def make_poll(
    localtime_epoch: int | None, temp_f: float | None, **overrides: object
) -> dict:
    """Build a ``weather_readings`` row, defaulting to the city used by the usage models."""
    city_fields = {"city_key": USAGE_CITY, "city_name": "Veltara"}
    return {
        **city_fields,
        "localtime_epoch": localtime_epoch,
        "temp_f": temp_f,
        **overrides,
    }


def view(
    viewer: str | None,
    view_time: object,
    category: str | None,
    spent: object = 5,
    liked: object = 1,
) -> dict:
    """Build a ``watch_events`` row."""
    values = (viewer, view_time, category, spent, liked)
    string_values = [None if value is None else str(value) for value in values]
    return dict(zip(TABLE_SCHEMAS["watch_events"].names, string_values))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text; after ``collect`` this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()
