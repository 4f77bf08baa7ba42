"""Destination recommendations based on passengers with the same home airport.

Arrays in this module hold each airport at most once, so their size is bounded by the number of airports.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.models.linear import CUTOFF
from starmart.models.registry import report_metrics
from starmart.operators.skew import skew_join
from starmart.plans.staging import read_staged_tables
from starmart.reports.segments import join_segments
from starmart.scratch import materialize
from starmart.sources.extracts import ROUTE, SEGMENT_KEY
from starmart.sources.warehouse import Load, create_scratch_warehouse

MODEL = "destinations"
RECOMMENDATIONS = "summary.recommended_destinations"
TOP_K = 5

# Pseudo-count for smoothing towards global popularity, which stabilizes scores for small home airports.
PRIOR_TRAVELLERS = 50


def build_travel_histories(
    staged: Mapping[str, DataFrame], cutoff: datetime
) -> DataFrame:
    """Return the travel history of each passenger who flew before ``cutoff``.

    ``home`` is the departure airport of their first flight, or an empty string if unknown. ``visited`` holds their
    arrival airports before the cutoff, and ``later`` those from the cutoff onwards.
    """
    departed = staged["flights"].dropna(
        subset=["arrival_airport", "scheduled_departure", "actual_departure"]
    )
    visits = join_segments(
        staged["ticket_flights"].select(*SEGMENT_KEY),
        flights=departed.select("flight_id", *ROUTE, "scheduled_departure"),
        tickets=staged["tickets"].select("ticket_no", "passenger_id").dropna(),
    )
    is_train = F.col("scheduled_departure") < cutoff
    airport = F.col("arrival_airport")
    first_departure = F.min(F.struct("scheduled_departure", "departure_airport"))[
        "departure_airport"
    ]
    histories = visits.groupBy("passenger_id").agg(
        F.coalesce(first_departure, F.lit("")).alias("home"),
        F.collect_set(F.when(is_train, airport)).alias("visited"),
        F.collect_set(F.when(~is_train, airport)).alias("later"),
    )
    return histories.filter(F.array_size("visited") > 0)


def rank_airports(histories: DataFrame) -> DataFrame:
    """Rank all visited airports for each ``home`` airport.

    Returns ``airports`` in descending score order, their ``scores``, and the global ``popularity`` ranking. A score is
    the smoothed fraction of the home airport's passengers who have visited the destination.
    """
    visitors = (
        histories.select("home", F.explode("visited").alias("airport"))
        .groupBy("home", "airport")
        .count()
    )
    visitor_map = F.map_from_entries(F.collect_list(F.struct("airport", "count")))
    global_counts = (
        visitors.groupBy("airport").agg(F.sum("count").alias("count")).agg(visitor_map)
    )
    home_stats = (
        visitors.groupBy("home")
        .agg(visitor_map.alias("local"))
        .join(histories.groupBy("home").agg(F.count("*").alias("travellers")), "home")
        .withColumns(
            {
                "overall": global_counts.scalar(),
                "everyone": histories.agg(F.count("*")).scalar(),
            }
        )
    )

    def smoothed_share(_: Column, local_count: Column, global_count: Column) -> Column:
        prior = PRIOR_TRAVELLERS * global_count / F.col("everyone")
        return (F.coalesce(local_count, F.lit(0)) + prior) / (
            F.col("travellers") + PRIOR_TRAVELLERS
        )

    def sort_by_score_desc(scores: Column | str) -> Column:
        entries = F.transform(
            F.map_entries(scores),
            lambda entry: F.struct(-entry["value"], entry.alias("entry")),
        )
        return F.sort_array(entries)["entry"]

    ranked = sort_by_score_desc(F.map_zip_with("local", "overall", smoothed_share))
    return home_stats.select(
        "home",
        ranked["key"].alias("airports"),
        ranked["value"].alias("scores"),
        sort_by_score_desc("overall")["key"].alias("popularity"),
    )


def _top_unvisited(ranking_col: str) -> Column:
    # At most size(visited) entries are filtered out, so only the first size(visited) + TOP_K are needed.
    candidates = F.slice(ranking_col, 1, F.array_size("visited") + TOP_K)
    return F.slice(F.array_except(candidates, "visited"), 1, TOP_K)


def write_recommendations(
    load: Load, staged: Mapping[str, DataFrame], cutoff: datetime = CUTOFF
) -> None:
    """Write each passenger's top unvisited airports, based on flights scheduled before ``cutoff``.

    Reports the hit rates of the model and of a popularity baseline, over passengers who visited a new destination
    after the cutoff.
    """
    histories = materialize(build_travel_histories(staged, cutoff))
    with_rankings = skew_join(histories, materialize(rank_airports(histories)), "home")
    top_k = with_rankings.select(
        "*", F.posexplode(_top_unvisited("airports")).alias("index", "airport_code")
    )
    score = F.element_at(
        "scores", F.array_position("airports", F.col("airport_code")).cast("int")
    )
    rank = F.col("index") + 1
    load.replace_table(
        RECOMMENDATIONS,
        top_k.select(
            "passenger_id", rank.alias("place"), "airport_code", score.alias("score")
        ),
    )

    eval_df = with_rankings.filter(
        F.arrays_overlap(F.array_except("later", "visited"), "popularity")
    )
    hit_rates = [
        F.avg(F.arrays_overlap(_top_unvisited(ranking_col), "later").cast("int")).alias(
            metric
        )
        for metric, ranking_col in {
            "model_hit_rate": "airports",
            "popularity_hit_rate": "popularity",
        }.items()
    ]
    report_metrics(load, MODEL, **eval_df.agg(*hit_rates).first().asDict())


def recommend_destinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top five unvisited airports for each passenger, ranked by score."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.load() as load:
        write_recommendations(load, read_staged_tables(spark, source_dir))
    return warehouse.read(RECOMMENDATIONS)
