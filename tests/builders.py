"""Builders for small test inputs."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import schemas

START_TIME = datetime(2024, 4, 15, 10, tzinfo=timezone.utc)

TABLE_SCHEMAS = {
    "stored_readings": schemas.ARCHIVE_SCHEMA,
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "api_responses": schemas.FETCH_SCHEMA,
    "archive_files": schemas.PACKED_FILE_SCHEMA,
    "poll_cities": schemas.POLL_CITY_SCHEMA,
    "watchlists": schemas.WATCHLIST_ENTRY_SCHEMA,
    "name_rules": schemas.NAME_RULE_SCHEMA,
}


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from rows, filling omitted trailing values with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def to_parquet_bytes(table: pa.Table) -> bytes:
    stream = pa.BufferOutputStream()
    pq.write_table(table, stream)
    return stream.getvalue().to_pybytes()


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def readings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build an archive DataFrame from (name, temperature, humidity, time[, date]) tuples."""
    return make_df(spark, rows, schemas.ARCHIVE_SCHEMA)


def payload(
    name="Rabat", temperature=20.5, humidity=70, time="2024-04-15 10:00:00", **extra
) -> bytes:
    fields = {
        "CityName": name,
        "Temperature": temperature,
        "Humidity": humidity,
        "CreationTime": time,
    }
    return json.dumps(fields | extra).encode()


def messages(
    spark: SparkSession, payloads: Iterable[bytes | None], first_offset: int = 0
) -> DataFrame:
    """Build a DataFrame of messages from one topic partition, timestamped one second apart."""
    records = enumerate(payloads, first_offset)
    return make_df(
        spark,
        [
            (START_TIME + timedelta(seconds=offset), 0, offset, body)
            for offset, body in records
        ],
        schemas.MESSAGE_SCHEMA,
    )


def make_response(name="Rabat", temperature=20.5, humidity=70, **extra) -> str:
    return json.dumps(
        {"name": name, "main": {"temp": temperature, "humidity": humidity}} | extra
    )


def make_fetch_log(
    spark: SparkSession, responses: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a fetch log DataFrame from (status, body) tuples."""
    rows = [
        (index, 1, "Casablanca", status, body, None, START_TIME)
        for index, (status, body) in enumerate(responses)
    ]
    return make_df(spark, rows, schemas.FETCH_SCHEMA)


def write_files(folder: Path, files: dict[str, str | bytes]) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def write_data_folder(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write each table in TABLE_SCHEMAS as two Parquet files. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(2):
            rows = tables.get(name, [])[part::2]
            pq.write_table(
                make_arrow_table(rows, schema),
                folder / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(folder)
