"""Coordinates, distances and spatial indexing on a spherical Earth.

A position is a struct of three Earth-centred coordinates in kilometres. Straight-line (chord)
distances have the same ordering as great-circle distances, and a cubic grid over positions needs no
special handling at the poles or the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    conv,
    cos,
    degrees,
    floor,
    hypot,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("u", "v", "w")

# For cubes of at least this side length, the index along each axis fits in 21 bits.
SMALLEST_CUBE_KM = 2.0**-7
_INDEX_RANGE = 2**21


def position(longitude: Column | str, latitude: Column | str) -> Column:
    """Convert longitude and latitude in degrees to an Earth-centred position."""
    lon = radians(longitude)
    lat = radians(latitude)
    return struct(
        (EARTH_RADIUS_KM * cos(lat) * cos(lon)).alias("u"),
        (EARTH_RADIUS_KM * cos(lat) * sin(lon)).alias("v"),
        (EARTH_RADIUS_KM * sin(lat)).alias("w"),
    )


def longitude_latitude(pos: Column) -> tuple[Column, Column]:
    """Convert a position to longitude (-180 to 180) and latitude (-90 to 90) in degrees."""
    return (
        degrees(atan2(pos["v"], pos["u"])),
        degrees(atan2(pos["w"], hypot(pos["u"], pos["v"]))),
    )


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def vector_length(du: Column, dv: Column, dw: Column) -> Column:
    """Return the Euclidean norm of a 3D vector."""
    return sqrt(du * du + dv * dv + dw * dw)


def chord_km(pos_a: Column, pos_b: Column) -> Column:
    """Return the straight-line distance between two positions."""
    return vector_length(*(pos_a[axis] - pos_b[axis] for axis in AXES))


def great_circle_km(pos_a: Column, pos_b: Column) -> Column:
    """Return the great-circle distance between two positions."""
    diameter = 2 * EARTH_RADIUS_KM
    return diameter * asin(least(chord_km(pos_a, pos_b) / diameter, lit(1.0)))


def cube_id(i: Column, j: Column, k: Column) -> Column:
    """Encode a grid cube's three indices as a single ID."""
    return (i * _INDEX_RANGE + j) * _INDEX_RANGE + k


def cube_of(pos: Column, side_km: Column | float) -> Column:
    """Return the ID of the grid cube containing a position."""
    return cube_id(*(floor(pos[axis] / side_km) for axis in AXES))


def z_order(pos: Column) -> Column:
    """Interleave coordinate bits into a Z-order sort key, which keeps most nearby positions together."""

    def spread_bits(axis: str) -> Column:
        index = floor(pos[axis] / SMALLEST_CUBE_KM) + _INDEX_RANGE // 2
        # Parsing binary digits as octal inserts two zero bits between them.
        return conv(F.bin(index), 8, 10).cast("long")

    return spread_bits("u") * 4 + spread_bits("v") * 2 + spread_bits("w")
