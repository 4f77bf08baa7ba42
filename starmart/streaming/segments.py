"""Streaming jobs that stage sold segments, load them into the fact table and match them with check-ins."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.operators.inserts import conform_insert, truncate_and_reload
from starmart.operators.skew import prefilter_by_keys, skew_join
from starmart.plans.fact import (
    FACT_BOARDINGS,
    PENDING_SEGMENTS,
    SEGMENT_COLUMNS,
    STAGED_SEGMENTS,
    build_flight_attributes,
    require_dimensions,
    lookup_ticket_passenger_keys,
)
from starmart.plans.staging import clean_segments
from starmart.scratch import materialize
from starmart.sources.extracts import SEGMENT_KEY
from starmart.sources.warehouse import Load, Snapshot, Table, Warehouse
from starmart.streaming.sinks import StreamLoad

# Each batch appends partial counts, so a key may have several rows. ``compute_check_in_matches`` sums them.
CHECK_IN_COUNTS = Table(
    "live.check_in_counts",
    "ticket_no string, flight_id bigint, segment_rows bigint, pass_rows bigint, first_boarding_no int",
)


def stage_segments(segments: DataFrame, warehouse: Warehouse) -> StreamLoad:
    """Append incoming segments to their staging table with the batch's load timestamp."""

    def write_batch(load: Load, batch: DataFrame) -> int:
        return conform_insert(load, STAGED_SEGMENTS, batch)["rows"]

    return StreamLoad(
        "stage_segments", clean_segments(segments), warehouse, write_batch
    )


def append_facts(
    segments: DataFrame,
    warehouse: Warehouse,
    staged: Mapping[str, DataFrame] | None = None,
    without: Collection[str] = (),
) -> StreamLoad:
    """Append a fact row for each incoming segment, or defer it to ``PENDING_SEGMENTS`` if its flight is unknown.

    Flights and tickets come from ``staged``, which defaults to the staging layer as of each batch. If the flight
    change feed is also being applied, use ``load_sold_segments`` instead.
    """

    def write_batch(load: Load, batch: DataFrame) -> int:
        return _append_or_defer(
            load, batch, load.layer("staging") if staged is None else staged, without
        )

    return StreamLoad("append_facts", clean_segments(segments), warehouse, write_batch)


def load_sold_segments(segments: DataFrame, warehouse: Warehouse) -> StreamLoad:
    """Stage each incoming segment and, in the same load, append it to the fact table or defer it.

    The flight change feed rebuilds fact rows from staged segments. Committing both writes atomically ensures that it
    never sees a segment that is staged but not yet loaded into the fact table, or vice versa.
    """

    def write_batch(load: Load, batch: DataFrame) -> int:
        write_staging = partial(conform_insert, load, STAGED_SEGMENTS, batch)
        metrics, _ = run_concurrently(
            load.spark,
            [
                write_staging,
                partial(_append_or_defer, load, batch, load.layer("staging"), ()),
            ],
        )
        return metrics["rows"]

    return StreamLoad(
        "load_sold_segments", clean_segments(segments), warehouse, write_batch
    )


def load_pending_segments(
    load: Load, staged: Mapping[str, DataFrame], without: Collection[str] = ()
) -> int:
    """Move pending segments whose flight is in ``staged`` into the fact table, and return the number moved.

    The flight change feed and a full reload already do this, so it is only needed after staging flights separately.
    """
    load.create_if_absent(PENDING_SEGMENTS)
    pending = load.read(PENDING_SEGMENTS.name).select(*SEGMENT_COLUMNS)
    flights = prefilter_by_keys(staged["flights"], pending, "flight_id")
    matched = materialize(
        skew_join(pending, flights.select("flight_id"), "flight_id", "left_semi")
    )
    load.retire(PENDING_SEGMENTS, matched.select("flight_id").distinct())
    return _append(load, matched, flights, staged, without)


def _append_or_defer(
    load: Load,
    segments: DataFrame,
    staged: Mapping[str, DataFrame],
    without: Collection[str],
) -> int:
    flights = prefilter_by_keys(staged["flights"], segments, "flight_id")
    unmatched = skew_join(
        segments, flights.select("flight_id"), "flight_id", "left_anti"
    )
    write_pending = partial(conform_insert, load, PENDING_SEGMENTS, unmatched)
    return run_concurrently(
        load.spark,
        [partial(_append, load, segments, flights, staged, without), write_pending],
    )[0]


def _append(
    load: Load,
    segments: DataFrame,
    flights: DataFrame,
    staged: Mapping[str, DataFrame],
    without: Collection[str],
) -> int:
    require_dimensions(load, without)
    df = segments
    if "passenger" not in without:
        df = skew_join(
            df,
            lookup_ticket_passenger_keys(load, staged["tickets"], segments),
            "ticket_no",
            "left",
        )
    facts = skew_join(
        df,
        build_flight_attributes(load, flights, without),
        "flight_id",
        keys_from=segments,
    )
    return conform_insert(load, FACT_BOARDINGS, facts)["rows"]


def match_check_ins(
    segments: DataFrame, passes: DataFrame, warehouse: Warehouse
) -> StreamLoad:
    """Maintain segment and boarding pass counts per ticket and flight for ``compute_check_in_matches``.

    A stream-stream join could emit an unmatched row only after its watermark passed. Counting both sides per key
    reports it immediately and corrects it whenever the match arrives. Counts are additive, so each batch appends its
    own without keeping state or reading the table.
    """
    segment_events = segments.selectExpr(
        *SEGMENT_KEY, "1L AS segment_rows", "0L AS pass_rows"
    )
    pass_events = passes.selectExpr(
        *SEGMENT_KEY, "0L AS segment_rows", "1L AS pass_rows", "boarding_no"
    )
    events = segment_events.unionByName(pass_events, allowMissingColumns=True)

    def write_batch(load: Load, batch: DataFrame) -> int:
        counts = _sum_check_in_counts(
            batch.withColumnRenamed("boarding_no", "first_boarding_no")
        )
        return conform_insert(load, CHECK_IN_COUNTS, counts)["rows"]

    return StreamLoad("match_check_ins", events, warehouse, write_batch)


def compute_check_in_matches(snapshot: Snapshot) -> DataFrame:
    """Return one row per ticket and flight, with its counts and ``match_state``: boarded, no_pass or no_segment."""
    unmatched_state = F.when(F.col("pass_rows") == 0, "no_pass").when(
        F.col("segment_rows") == 0, "no_segment"
    )
    match_state = unmatched_state.otherwise("boarded").alias("match_state")
    counts = _sum_check_in_counts(snapshot.read(CHECK_IN_COUNTS.name))
    return counts.select(
        *SEGMENT_KEY, "segment_rows", "pass_rows", match_state, "first_boarding_no"
    )


def compact_check_ins(load: Load) -> int:
    """Compact the per-batch counts into one row per key, and return the number of keys."""
    return truncate_and_reload(
        load, CHECK_IN_COUNTS, _sum_check_in_counts(load.read(CHECK_IN_COUNTS.name))
    )["rows"]


def _sum_check_in_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*SEGMENT_KEY).agg(
        F.sum("segment_rows").alias("segment_rows"),
        F.sum("pass_rows").alias("pass_rows"),
        F.min("first_boarding_no").alias("first_boarding_no"),
    )
