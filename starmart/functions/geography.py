"""Geographic coordinate parsing and distance calculation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

_DEGREES = r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))"
_POINT = rf"\A\({_DEGREES},{_DEGREES}\)\z"


def parse_point(text: Column | str) -> Column:
    """Parse ``(longitude,latitude)`` in decimal degrees into a struct in radians; null if malformed or out of range."""
    stripped = F.replace(text, F.lit(" "))
    longitude, latitude = (
        F.regexp_extract(stripped, _POINT, group).try_cast("double") for group in (1, 2)
    )
    in_range = (F.abs(longitude) <= 180) & (F.abs(latitude) <= 90)
    return F.when(
        in_range,
        F.struct(
            F.radians(longitude).alias("longitude"),
            F.radians(latitude).alias("latitude"),
        ),
    )


def great_circle_km(start: Column, end: Column) -> Column:
    """Compute the haversine distance in kilometers between two parsed points."""

    def haversine(axis: str) -> Column:
        return F.pow(F.sin((end[axis] - start[axis]) / 2), 2)

    hav_angle = haversine("latitude") + F.cos(start["latitude"]) * F.cos(
        end["latitude"]
    ) * haversine("longitude")
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )
