"""Data quality checks for seat assignments on boarding passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import concat_true_condition_names
from starmart.operators.constraints import find_duplicate_keys
from starmart.operators.skew import skew_join
from starmart.scratch import materialize
from starmart.sources.extracts import SEGMENT_KEY, read_raw_tables


def seat_assignment_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each ticket, flight and seat flagged as ``given_twice`` (to different tickets) or ``not_on_seat_map``.

    A seat is validated against the seat map only if the flight exists and its aircraft type has a seat map.
    """
    raw = read_raw_tables(spark, source_dir)
    seat_key = ["flight_id", "seat_no"]
    assignments = materialize(
        raw["boarding_passes"].select(*SEGMENT_KEY, "seat_no").dropna().distinct()
    )
    seat_map = (
        raw["seats"]
        .select("aircraft_code", "seat_no", F.lit(True).alias("on_map"))
        .distinct()
    )
    flights = raw["flights"].select("flight_id", "aircraft_code")
    flights_with_seat_map = skew_join(
        flights,
        seat_map.select("aircraft_code").distinct(),
        "aircraft_code",
        "left_semi",
    )

    joined = skew_join(
        assignments, find_duplicate_keys(assignments, seat_key), seat_key, "left"
    )
    joined = materialize(
        skew_join(
            joined, flights_with_seat_map, "flight_id", "left", keys_from=assignments
        )
    )
    joined = skew_join(joined, seat_map, ["aircraft_code", "seat_no"], "left")
    violations = {
        "given_twice": F.isnotnull("row_count"),
        "not_on_seat_map": F.isnotnull("aircraft_code") & F.isnull("on_map"),
    }
    return joined.select(
        *assignments.columns, concat_true_condition_names(violations).alias("problems")
    ).filter("problems != ''")
