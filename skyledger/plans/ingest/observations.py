"""Full weather observations, including the coordinates, pressure, wind and conditions that messages omit."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    schema_of_variant,
    timestamp_micros,
    timestamp_seconds,
    try_variant_get,
    unix_micros,
    when,
)

from skyledger.operators.latest import greatest_per_key
from skyledger.operators.responses import validate_fetches
from skyledger.schemas import OBSERVATION_JSON_SCHEMA
from skyledger.sources import tables
from skyledger.sources.table_set import TableSpec, TableSet
from skyledger.sources.workspace import cached, new_folder

_OBSERVATION_SCHEMA = (
    "city_name string, observed_at timestamp, latitude double, longitude double, temperature double, humidity int, "
    "pressure int, wind_speed double, conditions string, fetches bigint, first_fetched_at timestamp"
)
_FETCH_KEY_SCHEMA = "fetched_at timestamp, fetch_id bigint"
_END_OF_YEAR_9999 = 253_402_300_799


class ObservationTable:
    """Observations deduplicated by exact city name and observation time, keeping the values of the latest fetch.

    The table tracks which fetches it has loaded, so loads are idempotent and batches may overlap or arrive out of
    order. Missing values and values of the wrong type are stored as null.
    """

    def __init__(self, spark: SparkSession, folder: str):
        deduplicate = partial(
            greatest_per_key,
            keys=["city_name", "observed_at"],
            order=["fetched_at", "fetch_id"],
            fetches=F.sum("fetches"),
            first_fetched_at=F.min("first_fetched_at"),
        )
        specs = {
            "observations": TableSpec(
                f"{_OBSERVATION_SCHEMA}, {_FETCH_KEY_SCHEMA}", deduplicate
            ),
            "loaded": TableSpec(_FETCH_KEY_SCHEMA),
        }
        self.store = TableSet(spark, folder, specs)

    def load(self, fetches: DataFrame) -> int:
        """Load new, successful fetches that have a city name and observation time, and return the number loaded."""
        # A lower bound on fetch time lets the scan skip data from earlier loads.
        batch_start = timestamp_micros(
            lit(fetches.agg(unix_micros(F.min("fetched_at"))).first()[0] or 0)
        )
        with self.store.commit() as commit:
            loaded_fetches = commit.read("loaded").filter(
                col("fetched_at") >= batch_start
            )
            with cached(
                _parse_observations(fetches).join(
                    loaded_fetches, "fetch_id", "left_anti"
                )
            ) as new_rows:
                if count := new_rows.count():
                    commit.append("observations", new_rows)
                    commit.append("loaded", new_rows)
        return count

    def read(self) -> DataFrame:
        return self.store.snapshot().read("observations").drop("fetched_at", "fetch_id")


def observation_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logged responses into a typed table of distinct observations, and return that table."""
    table = ObservationTable(spark, new_folder(spark, "observations"))
    table.load(tables.api_responses(spark, data_dir))
    return table.read()


def _parse_observations(fetches: DataFrame) -> DataFrame:
    responses = validate_fetches(fetches, OBSERVATION_JSON_SCHEMA).filter(
        col("cause").isNull()
    )
    timestamped = responses.select("fetch_id", "fetched_at", "answer.*").filter(
        col("dt").between(0, _END_OF_YEAR_9999)
    )
    return timestamped.filter(_string_or_null(col("name")) != "").select(
        _string_or_null(col("name")).alias("city_name"),
        timestamp_seconds("dt").alias("observed_at"),
        col("coord.lat").alias("latitude"),
        col("coord.lon").alias("longitude"),
        col("main.temp").alias("temperature"),
        "main.humidity",
        "main.pressure",
        col("wind.speed").alias("wind_speed"),
        _string_or_null(try_variant_get("weather", "$[0].main", "variant")).alias(
            "conditions"
        ),
        lit(1).alias("fetches"),
        col("fetched_at").alias("first_fetched_at"),
        "fetched_at",
        "fetch_id",
    )


def _string_or_null(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
