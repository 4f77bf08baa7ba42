"""Sessionize delay and cancellation messages into disruption episodes per airport.

Spark's session windows would need a watermark, which drops late messages, and would sort all of a hub's messages in
one task. Instead, messages are grouped into time buckets (``slot``) the size of the session gap. A bucket belongs to
a single episode, so episodes are merged from one span per bucket, and messages are assigned by an equi-join on it.

A batch replaces only the affected episodes. A merged episode starts from the counts of its largest existing episode,
the *base*, whose messages are not reprocessed, so extending a hub's long episode costs no more than starting a new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import normalize_label
from starmart.functions.times import MICROS_PER_HOUR, epoch_hour
from starmart.operators.inserts import conform_insert, replace_rows_by_key
from starmart.operators.skew import prefilter_by_keys, skew_join
from starmart.scratch import materialize
from starmart.sources.warehouse import Load, Table, Warehouse
from starmart.streaming.sinks import StreamLoad

DISRUPTED_STATUSES = ("DELAYED", "CANCELLED")
SESSION_GAP_HOURS = 3

DISRUPTION_MESSAGES = Table(
    "live.disruption_messages",
    "departure_airport string, changed_at timestamp, update_id bigint, flight_id bigint, slot string",
    sorted_by="slot",
)
DISRUPTION_EPISODES = Table(
    "live.disruption_episodes",
    "departure_airport string, started_at timestamp, ended_at timestamp, messages bigint, flight_count bigint",
    sorted_by="ended_at",
)


def track_disruptions(updates: DataFrame, warehouse: Warehouse) -> StreamLoad:
    """Keep ``DISRUPTION_EPISODES`` up to date. A late message may extend an existing episode or merge two."""
    disruptions = updates.filter(
        normalize_label("status").isin(*DISRUPTED_STATUSES)
    ).dropna(subset="departure_airport")
    return StreamLoad("track_disruptions", disruptions, warehouse, extend_episodes)


def extend_episodes(load: Load, messages: DataFrame) -> int:
    """Merge disruption messages into the stored episodes, and return the number of messages processed."""
    load.create_if_absent(DISRUPTION_EPISODES)
    load.create_if_absent(DISRUPTION_MESSAGES)
    messages = messages.withColumn(
        "slot", _airport_bucket_key(_time_bucket("changed_at"))
    ).select(DISRUPTION_MESSAGES.schema.names)
    new_spans = materialize(
        messages.groupBy("departure_airport", "slot")
        .agg(
            F.min("changed_at").alias("started_at"),
            F.max("changed_at").alias("ended_at"),
        )
        .drop("slot")
    )
    adjacent_episodes = _read_adjacent_episodes(load, new_spans)
    if adjacent_episodes is None:
        return 0
    spans = materialize(
        _assign_spans_to_affected_episodes(
            adjacent_episodes.unionByName(new_spans, allowMissingColumns=True)
        )
    )
    episodes = _update_episode_counts(
        spans, messages, load.read(DISRUPTION_MESSAGES.name)
    )
    superseded_keys = spans.filter("messages IS NOT NULL").select(
        "departure_airport", "started_at"
    )
    replace_rows_by_key(load, DISRUPTION_EPISODES, superseded_keys, episodes)
    return conform_insert(load, DISRUPTION_MESSAGES, messages)["rows"]


def _time_bucket(timestamp_column: str) -> Column:
    return F.floor(epoch_hour(timestamp_column) / SESSION_GAP_HOURS)


def _airport_bucket_key(bucket: Column) -> Column:
    """Combine the time bucket and airport into the key used to store and look up messages."""
    return F.concat_ws(" ", bucket, "departure_airport")


def _read_adjacent_episodes(load: Load, spans: DataFrame) -> DataFrame | None:
    """Read episodes at the spans' airports within one session gap of their time range; ``None`` if ``spans`` is empty."""
    min_start, max_end = spans.agg(
        F.unix_micros(F.min("started_at")), F.unix_micros(F.max("ended_at"))
    ).first()
    if min_start is None:
        return None
    gap_micros = SESSION_GAP_HOURS * MICROS_PER_HOUR
    since, until = (
        F.timestamp_micros(F.lit(micros))
        for micros in (min_start - gap_micros, max_end + gap_micros)
    )
    candidates = load.read(DISRUPTION_EPISODES.name).filter(
        (F.col("ended_at") >= since) & (F.col("started_at") <= until)
    )
    return candidates.join(
        spans.select("departure_airport").distinct(), "departure_airport", "left_semi"
    )


def _assign_spans_to_affected_episodes(spans: DataFrame) -> DataFrame:
    """Assign each span its merged ``episode``, keeping only episodes that contain a new span (one with null counts)."""
    airport_window = Window.partitionBy("departure_airport").orderBy(
        "started_at", "ended_at"
    )
    previous_max_end = F.max("ended_at").over(
        airport_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = (
        F.unix_micros("started_at") - F.unix_micros(previous_max_end)
        > SESSION_GAP_HOURS * MICROS_PER_HOUR
    )
    episode_window = Window.partitionBy("departure_airport", "episode_no")
    stored_episode = F.when(
        F.isnotnull("messages"),
        F.struct("messages", "flight_count", "started_at", "ended_at"),
    )
    episode = F.struct(
        "departure_airport",
        F.min("started_at").over(episode_window).alias("started_at"),
        F.max("ended_at").over(episode_window).alias("ended_at"),
        F.max(stored_episode).over(episode_window).alias("base"),
    )
    return (
        spans.withColumn("after_pause", exceeds_gap)
        .withColumn("episode_no", F.count_if("after_pause").over(airport_window))
        .withColumns(
            {
                "episode": episode,
                "touched": F.bool_or(F.isnull("messages")).over(episode_window),
            }
        )
        .filter("touched")
        .select(
            *spans.columns,
            "episode",
            (stored_episode == F.col("episode.base")).eqNullSafe(True).alias("is_base"),
        )
    )


def _update_episode_counts(
    spans: DataFrame, new_messages: DataFrame, stored_messages: DataFrame
) -> DataFrame:
    """Return the merged episodes, adding the distinct messages and flights missing from each base to its counts."""
    non_base_spans = spans.filter("NOT is_base").withColumn(
        "slot_no",
        F.explode(F.sequence(_time_bucket("started_at"), _time_bucket("ended_at"))),
    )
    buckets = materialize(
        non_base_spans.groupBy(
            _airport_bucket_key(F.col("slot_no")).alias("slot"), "episode"
        ).agg(F.count("messages").alias("stored"))
    )
    reassigned_messages = prefilter_by_keys(
        stored_messages, buckets.filter("stored > 0"), "slot"
    )
    added_messages = materialize(
        skew_join(
            new_messages.unionByName(reassigned_messages),
            buckets.drop("stored"),
            "slot",
        )
    )

    join_keys = ["departure_airport", "flight_id"]
    candidate_flights = (
        added_messages.filter("episode.base IS NOT NULL")
        .select(*join_keys, "episode")
        .distinct()
    )
    base_messages = skew_join(
        prefilter_by_keys(stored_messages, added_messages, "flight_id"),
        candidate_flights,
        join_keys,
    ).filter("changed_at BETWEEN episode.base.started_at AND episode.base.ended_at")
    combined = added_messages.withColumn("in_base", F.lit(False)).unionByName(
        base_messages.withColumn("in_base", F.lit(True))
    )
    unpivoted_ids = combined.selectExpr(
        "episode",
        "in_base",
        "stack(2, true, update_id, false, flight_id) AS (is_message, id)",
    )
    distinct_ids = unpivoted_ids.groupBy("episode", "is_message", "id").agg(
        (~F.bool_or("in_base")).alias("is_new")
    )
    count_deltas = distinct_ids.groupBy("episode").agg(
        F.expr("count_if(is_new AND is_message)").alias("messages"),
        F.expr("count_if(is_new AND NOT is_message)").alias("flight_count"),
    )
    total_exprs = [
        f"{column} + coalesce(episode.base.{column}, 0) AS {column}"
        for column in ("messages", "flight_count")
    ]
    return count_deltas.selectExpr("episode.*", *total_exprs)
