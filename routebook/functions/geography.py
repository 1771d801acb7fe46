"""Geospatial expressions for a spherical Earth model.

Euclidean distance in 3D increases monotonically with great-circle distance, so proximity searches
can use a regular 3D grid with no special cases at the poles or the antimeridian.
"""

import math

EARTH_RADIUS_METRES = 6_371_000

# Latitude limit of the Web Mercator projection, in whole degrees.
MAX_MAP_LATITUDE = 85


def to_cartesian(latitude: str, longitude: str) -> dict[str, str]:
    """Convert a position to Earth-centred ``x``, ``y`` and ``z`` coordinates, in metres."""
    lat = f"radians({latitude})"
    lon = f"radians({longitude})"
    return {
        "x": f"{EARTH_RADIUS_METRES} * cos({lat}) * cos({lon})",
        "y": f"{EARTH_RADIUS_METRES} * cos({lat}) * sin({lon})",
        "z": f"{EARTH_RADIUS_METRES} * sin({lat})",
    }


def chord_metres(arc_metres: float) -> float:
    """Return the chord length for a great-circle distance of ``arc_metres``."""
    return 2 * EARTH_RADIUS_METRES * math.sin(arc_metres / (2 * EARTH_RADIUS_METRES))


def great_circle_metres(start: str, end: str) -> str:
    """Compute the haversine distance between structs with ``stop_lat`` and ``stop_lon`` in degrees."""
    lat_term, lon_term = (
        f"pow(sin(radians({start}.{field} - {end}.{field}) / 2), 2)"
        for field in ("stop_lat", "stop_lon")
    )
    cos_product = f"cos(radians({start}.stop_lat)) * cos(radians({end}.stop_lat))"
    haversine = f"{lat_term} + {cos_product} * {lon_term}"
    return (
        f"(2 * {EARTH_RADIUS_METRES} * asin(sqrt(if({haversine} > 1, 1, {haversine}))))"
    )


def map_tile(latitude: str, longitude: str, zoom: int) -> dict[str, str]:
    """Compute a position's Web Mercator ``tile_x`` and ``tile_y``. Longitude 180 wraps to -180."""
    x_fraction = f"if({longitude} = 180, 0, {longitude} + 180) / 360"
    y_fraction = f"(1 - ln(tan(radians(45 + {latitude} / 2))) / pi()) / 2"
    return {
        name: f"least(floor({2**zoom} * ({fraction})), {2**zoom - 1})"
        for name, fraction in (("tile_x", x_fraction), ("tile_y", y_fraction))
    }


def encode_z_order(zoom: int) -> str:
    """Compute a tile's Z-order (Morton) code by interleaving the bits of ``tile_x`` and ``tile_y``.

    Dropping the two lowest bits gives the code of the parent tile at the previous zoom level.
    """
    return " | ".join(
        f"shiftleft({name} & {1 << bit}, {bit + offset})"
        for bit in range(zoom)
        for offset, name in enumerate(("tile_x", "tile_y"))
    )


def decode_z_order(z_order: str, zoom: int) -> dict[str, str]:
    """Recover ``tile_x`` and ``tile_y`` from an ``encode_z_order`` code at ``zoom`` or lower."""

    def deinterleave(offset: int) -> str:
        bits = (
            f"(shiftright({z_order}, {bit + offset}) & {1 << bit})"
            for bit in range(zoom)
        )
        return f"int({' | '.join(bits)})"

    return {"tile_x": deinterleave(0), "tile_y": deinterleave(1)}
