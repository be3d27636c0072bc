"""Geospatial nearest-neighbour search over recent events, without a cross join.

Events are aggregated to one *site* per location and period, so a location that reports often is still one candidate.
Locations are converted to 3D Cartesian coordinates, which avoids special cases at the poles and the date line. Each
query searches the eight surrounding grid cells, and only queries with no match in range are retried on a coarser grid.
"""

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    explode,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    xxhash64,
)

from skyledger.sources.workspace import stage_as_parquet

EARTH_RADIUS_KM = 6371.0
# The last search radius (half the cell edge) exceeds any distance on Earth.
CUBE_EDGES_KM = (0.5, 5.0, 50.0, 500.0, 5000.0, 50_000.0)


def great_circle_km(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    """Return the haversine distance in km between two points given in degrees; exactly 0 if they are equal."""
    sin_lat = sin(radians(other_latitude - latitude) / 2)
    sin_lon = sin(radians(other_longitude - longitude) / 2)
    half_chord = sqrt(
        sin_lat * sin_lat
        + cos(radians(latitude)) * cos(radians(other_latitude)) * sin_lon * sin_lon
    )
    return 2 * EARTH_RADIUS_KM * asin(least(half_chord, lit(1.0)))


def find_nearest_recent_sites(
    queries: DataFrame, events: DataFrame, max_age: int
) -> DataFrame:
    """For each query, find the nearest location with an event in ``[time - max_age, time]``.

    Both inputs have ``latitude``, ``longitude`` and an integer ``time``; queries also have a unique ``query_id``.
    Returns ``query_id``, ``time``, the site's coordinates and ``distance_km``. Distances are compared in whole metres,
    and all tied locations are returned. Queries with no recent event are omitted.
    """
    period = floor(col("time") / max_age)
    site_coords = [
        col(name).alias(f"site_{name}") for name in ("latitude", "longitude")
    ]
    grouped = events.groupBy(period.alias("period"), *site_coords)
    sites = stage_as_parquet(
        grouped.agg(F.min("time").alias("first"), F.max("time").alias("last"))
    )
    unmatched = queries.select("query_id", "time", "latitude", "longitude")
    matches = []
    for edge_km in CUBE_EDGES_KM:
        probes = unmatched.withColumn("period", explode(array(period - 1, period)))
        results = stage_as_parquet(_search_grid(probes, sites, edge_km, max_age))
        matches.append(results.filter(col("distance_km").isNotNull()))
        unmatched = results.filter(col("distance_km").isNull()).select(
            *unmatched.columns
        )
        if unmatched.isEmpty():
            break
    nearest = reduce(DataFrame.union, matches).drop("latitude", "longitude")
    return nearest.withColumnsRenamed(
        {"site_latitude": "latitude", "site_longitude": "longitude"}
    )


def _search_grid(
    probes: DataFrame, sites: DataFrame, edge_km: float, max_age: int
) -> DataFrame:
    """Return each query's nearest sites within ``edge_km / 2``, or one row with null site columns if there are none.

    The eight cells around a query fully cover that radius.
    """
    site_cell = xxhash64(
        *(
            floor(coord / edge_km)
            for coord in _to_cartesian("site_latitude", "site_longitude")
        )
    )
    min_corner = {
        f"corner_{i}": floor(coord / edge_km - 0.5)
        for i, coord in enumerate(_to_cartesian("latitude", "longitude"))
    }
    neighbour_cells = (
        xxhash64(*cell)
        for cell in product(*((col(name), col(name) + 1) for name in min_corner))
    )
    probe_cells = probes.withColumns(min_corner).withColumn(
        "cube", explode(array(*neighbour_cells))
    )
    # A period is as long as the lookback window, so a site that overlaps the window has its first or last event in it.
    is_recent = (col("first") <= col("time")) & (col("last") >= col("time") - max_age)
    distance_km = great_circle_km(
        *map(col, ("latitude", "longitude", "site_latitude", "site_longitude"))
    )
    distance_m = F.round(col("distance_km") * 1000)
    query_cols = ["query_id", "time", "latitude", "longitude"]
    candidates = (
        probe_cells.join(sites.withColumn("cube", site_cell), ["period", "cube"])
        .filter(is_recent)
        .select(
            *query_cols,
            "site_latitude",
            "site_longitude",
            distance_km.alias("distance_km"),
        )
        .filter(distance_m + 1 < edge_km * 500)
    )
    with_fallback = candidates.unionByName(
        probes.select(*query_cols), allowMissingColumns=True
    )
    rank = F.rank().over(
        Window.partitionBy("query_id").orderBy(distance_m.asc_nulls_last())
    )
    return (
        with_fallback.withColumn("place", rank)
        .filter(col("place") == 1)
        .drop("place")
        .distinct()
    )


def _to_cartesian(latitude_col: str, longitude_col: str) -> list[Column]:
    lat = radians(latitude_col)
    lon = radians(longitude_col)
    return [
        EARTH_RADIUS_KM * coord
        for coord in (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    ]
