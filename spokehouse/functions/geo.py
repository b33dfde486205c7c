"""Geospatial distance and grid functions.

Grids use Cartesian coordinates rather than degrees, so cells have the same size everywhere
and the poles and the antimeridian need no special handling.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")

# Subtracted from lower bounds so they still hold despite floating-point error.
_TOLERANCE_M = 1e-6


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), which feeds send for unknown locations."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def distance_m(
    lat_a: Column | str, lon_a: Column | str, lat_b: Column | str, lon_b: Column | str
) -> Column:
    """Return the great-circle (haversine) distance, rounded to the nearest metre."""
    sin_half_dlat = F.sin((F.radians(lat_b) - F.radians(lat_a)) / 2)
    sin_half_dlon = F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_half_dlon**2
    )
    return _arc_m(F.sqrt(haversine))


def distances_m(origin: np.ndarray, destinations: np.ndarray) -> np.ndarray:
    """Compute ``distance_m`` with NumPy inside a task. The last axis is (latitude, longitude)."""
    (lat_a, lon_a), (lat_b, lon_b) = np.radians(origin).T, np.radians(destinations).T
    sin_half_dlat = np.sin((lat_b - lat_a) / 2)
    sin_half_dlon = np.sin((lon_b - lon_a) / 2)
    sine = np.minimum(
        np.sqrt(sin_half_dlat**2 + np.cos(lat_a) * np.cos(lat_b) * sin_half_dlon**2), 1
    )
    return np.floor(np.arcsin(sine) * (2 * EARTH_RADIUS_M) + 0.5).astype(np.int64)


def cartesian(latitude: Column | str, longitude: Column | str) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred ``x``, ``y`` and ``z`` in metres."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return {
        "x": F.cos(lat) * F.cos(lon) * EARTH_RADIUS_M,
        "y": F.cos(lat) * F.sin(lon) * EARTH_RADIUS_M,
        "z": F.sin(lat) * EARTH_RADIUS_M,
    }


def grid_cell(cell_size_m: float) -> Column:
    """Return the index of the cubic grid cell containing the row's ``x``, ``y`` and ``z``."""
    return F.struct(
        *(F.floor((F.col(a) + EARTH_RADIUS_M) / cell_size_m).alias(a) for a in AXES)
    )


def bounding_box() -> Column:
    """Aggregate ``x``, ``y`` and ``z`` into a bounding box with ``low`` and ``high`` corners."""
    low = F.struct(*(F.min(axis).alias(axis) for axis in AXES))
    high = F.struct(*(F.max(axis).alias(axis) for axis in AXES))
    return F.struct(low.alias("low"), high.alias("high"))


def point_box() -> Column:
    """Return the row's ``x``, ``y`` and ``z`` as a zero-size bounding box."""
    return F.struct(F.struct(*AXES).alias("low"), F.struct(*AXES).alias("high"))


def longest_side_m(box: Column) -> Column:
    return F.greatest(*(box["high"][axis] - box["low"][axis] for axis in AXES))


def box_distance_m(a: Column, b: Column) -> Column:
    """Return a lower bound on ``distance_m`` between any point in box ``a`` and any in box ``b``."""
    gaps = [
        F.greatest(
            a["low"][axis] - b["high"][axis],
            b["low"][axis] - a["high"][axis],
            F.lit(0.0),
        )
        for axis in AXES
    ]
    chord = F.sqrt(sum(gap**2 for gap in gaps)) - _TOLERANCE_M
    return _arc_m(chord / (2 * EARTH_RADIUS_M))


def _arc_m(half_angle_sine: Column) -> Column:
    half_angle = F.asin(F.when(half_angle_sine > 1, 1.0).otherwise(half_angle_sine))
    return F.floor(half_angle * (2 * EARTH_RADIUS_M) + 0.5)
