"""Aggregate each feed's service into a zoomable layer of web map tiles.

A trip counts once per tile regardless of how many of its stops are in that tile, so counts cannot
be rolled up from child tiles. To avoid exploding stop times to every zoom level, tiles are indexed
in Z-order, which keeps each tile's descendants contiguous. In a trip's sorted tile list, each tile
is then a first occurrence starting at the zoom level where it diverges from the previous tile.
These counts are additive across trips, so only their sums are exploded across zoom levels.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from routebook.functions.expressions import aliased_columns
from routebook.functions.geography import (
    MAX_MAP_LATITUDE,
    map_tile,
    decode_z_order,
    encode_z_order,
)
from routebook.operators.proximity import get_geolocated_stops
from routebook.operators.services import explode_trips_by_day
from routebook.operators.shards import Shards
from routebook.operators.visits import stop_visits
from routebook.schemas import FEED_KEY, STOP_KEY, TYPICAL_DAYS
from routebook.sinks.tables import FEED_BUCKET_SQL, PartitionedTable
from routebook.workspace import materialize, new_temp_path, scratch, write_table

MAX_ZOOM = 16

# Each collected tile set either lies within one tile at this zoom level or holds only coarser
# tiles. This caps a set at 65,536 elements, even for a route that covers the whole map.
_REGION_ZOOM = 8

_TRIP_COUNT_COLUMNS = [f"{day}_trips" for day in TYPICAL_DAYS]
_COUNT_COLUMNS = ["stops", "routes", *_TRIP_COUNT_COLUMNS]
_TILE_SCHEMA = (
    "feed_id bigint, zoom int, tile_x int, tile_y int, "
    f"{', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}, bucket int"
)


class ServiceMap:
    """Persisted ``service_tiles`` output, partitioned by feed bucket."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, _TILE_SCHEMA, "bucket")

    def store(
        self,
        trips: DataFrame,
        calendar: DataFrame,
        stop_times: DataFrame,
        stops: DataFrame,
    ) -> None:
        """Overwrite tiles only for the feeds present in ``trips``, ``calendar`` or ``stops``."""
        feed_ids = reduce(
            DataFrame.union,
            (table.select(*FEED_KEY) for table in (trips, calendar, stops)),
        )
        updates = materialize(feed_ids.distinct()), service_tiles(
            trips, calendar, stop_times, stops
        )
        self._table.replace_feeds(
            *(df.selectExpr("*", FEED_BUCKET_SQL) for df in updates)
        )

    def read(self) -> DataFrame:
        """Return the stored tiles."""
        return self._table.read().drop("bucket")


def service_tiles(
    trips: DataFrame, calendar: DataFrame, stop_times: DataFrame, stops: DataFrame
) -> DataFrame:
    """Count distinct ``stops``, ``routes`` and trips by day per feed, zoom level and served tile.

    A trip serves the tiles of all its stop times, regardless of their arrival and departure times.
    Stops and routes are counted if they are served on Monday or Saturday.
    """
    coarse_tiles_sql = f"collect_set({_parent_tile_sql('region', 1)})"
    region_tiles = _tiles_by_region(trips, calendar, stop_times, stops)
    coarse_tiles = region_tiles.groupBy(*FEED_KEY, "owner", *_COUNT_COLUMNS).agg(
        *aliased_columns(tiles=coarse_tiles_sql)
    )
    first_occurrences = _count_first_occurrences(
        region_tiles, _REGION_ZOOM, MAX_ZOOM
    ).union(_count_first_occurrences(coarse_tiles, 0, _REGION_ZOOM - 1))
    return (
        first_occurrences.selectExpr("*", "explode(sequence(new_from, depth)) AS zoom")
        .groupBy(
            *FEED_KEY,
            "zoom",
            *aliased_columns(tile=_parent_tile_sql("tile", "depth - zoom")),
        )
        .agg(*aliased_columns(**{name: f"sum({name})" for name in _COUNT_COLUMNS}))
        .select(
            *FEED_KEY,
            "zoom",
            *aliased_columns(**decode_z_order("tile", MAX_ZOOM)),
            *_COUNT_COLUMNS,
        )
    )


def _parent_tile_sql(tile: str, levels_up: int | str) -> str:
    return f"shiftright({tile}, 2 * ({levels_up}))"


def _tiles_by_region(
    trips: DataFrame, calendar: DataFrame, stop_times: DataFrame, stops: DataFrame
) -> DataFrame:
    """Collect the ``tiles`` at maximum zoom for each trip, route and stop, per ``region``.

    ``owner`` identifies the trip, route or stop, and the count columns hold its contribution to
    each total. Equivalent trips are collapsed into one representative trip.
    """
    stop_tiles = (
        get_geolocated_stops(stops)
        .filter(f"abs(stop_lat) <= {MAX_MAP_LATITUDE}")
        .select(
            *STOP_KEY, *aliased_columns(**map_tile("stop_lat", "stop_lon", MAX_ZOOM))
        )
        .select(*STOP_KEY, *aliased_columns(tile=encode_z_order(MAX_ZOOM)))
        .select(
            "*",
            *aliased_columns(region=_parent_tile_sql("tile", MAX_ZOOM - _REGION_ZOOM)),
        )
    )
    visits = stop_visits(
        explode_trips_by_day(trips, calendar),
        stop_times,
        route_ids="route_id",
        days="service_day",
    )

    def build_owner_struct(*values: object) -> str:
        fields = (
            f"'{name}', bigint({value})"
            for name, value in zip(_COUNT_COLUMNS, values[1:])
        )
        return f"named_struct('owner', {values[0]}, {', '.join(fields)})"

    trip_count_exprs = (
        f"if(array_contains(days, '{day}'), alike, 0)" for day in TYPICAL_DAYS
    )
    owners_sql = f"""array({build_owner_struct('trip_id', 0, 0, *trip_count_exprs)}, {build_owner_struct('stop_id', 1, 0, 0, 0)})
                 || transform(route_ids, id -> {build_owner_struct('id', 0, 1, 0, 0)})"""
    with scratch(stops.sparkSession) as scratch_dir:
        visits = scratch_dir.save(visits)
        region_tiles = (
            Shards.of(visits, STOP_KEY)
            .join(visits, stop_tiles)
            .selectExpr(*FEED_KEY, f"inline({owners_sql})", "region", "tile")
            .groupBy(*FEED_KEY, "owner", *_COUNT_COLUMNS, "region")
            .agg(*aliased_columns(tiles="collect_set(tile)"))
        )
        return write_table(region_tiles, new_temp_path(stops.sparkSession, "regions"))


def _count_first_occurrences(
    owner_tiles: DataFrame, min_zoom: int, max_zoom: int
) -> DataFrame:
    """Sum owner counts per ``tile`` at ``max_zoom`` and first-occurrence zoom (``new_from``)."""
    divergence_zoom_sql = (
        f"{max_zoom} - int((length(bin(tile ^ get(tiles, at - 1))) - 1) DIV 2)"
    )
    to_entry_sql = f"(tile, at) -> struct(tile AS tile, coalesce({divergence_zoom_sql}, {min_zoom}) AS new_from)"
    return (
        owner_tiles.selectExpr(*FEED_KEY, *_COUNT_COLUMNS, "sort_array(tiles) AS tiles")
        .selectExpr(
            *FEED_KEY, *_COUNT_COLUMNS, f"inline(transform(tiles, {to_entry_sql}))"
        )
        .groupBy(*FEED_KEY, "tile", "new_from")
        .agg(
            *aliased_columns(
                **{name: f"sum({name})" for name in _COUNT_COLUMNS}, depth=str(max_zoom)
            )
        )
    )
