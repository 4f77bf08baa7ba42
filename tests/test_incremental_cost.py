"""Tests that incremental load I/O scales with the size of the change rather than the size of the table."""

import uuid
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starmart.frames import local_frame
from starmart.operators.inserts import conform_insert
from starmart.plans.dimensions import DIM_PASSENGER, DIMENSIONS, upsert_dimensions
from starmart.plans.fact import FACT_BOARDINGS, get_missing_roles, build_scratch_mart
from starmart.plans.flight_changes import STAGED_FLIGHTS, apply_flight_updates
from starmart.plans.late_keys import repair_missing_keys
from starmart.plans.staging import clean_flights, read_daily_extracts, stage_tables
from starmart.scratch import materialize
from starmart.session import session_settings
from starmart.sources.extracts import COLUMNS, read_extracts
from starmart.streaming.disruptions import DISRUPTION_EPISODES, extend_episodes
from starmart.streaming.flights import FLIGHT_STATE, merge_flight_state
from starmart.streaming.passengers import merge_tickets
from starmart.streaming.segments import append_facts
from tests.support import get_data_folder, collect_sorted_rows

LARGE_TABLE_ROWS = 400_000
# Parquet reads whole pages, which hold at most 20,000 rows.
MAX_ROWS_SCANNED = 70_000


@contextmanager
def cost_of(warehouse, table):
    """Measure the I/O of the enclosed block in rows.

    On exit, the yielded object's ``read`` is the number of rows all tasks read from files,
    and ``written`` is the number of rows added to the table's folder.
    """
    jvm_context = warehouse.spark.sparkContext._jsc.sc()
    folder = Path(warehouse.folder.path(table.name.replace(".", "/")))

    def count_stored_rows():
        return sum(
            pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet")
        )

    cost = SimpleNamespace()
    initial_row_count = count_stored_rows()
    job_group_id = uuid.uuid4().hex
    jvm_context.setJobGroup(job_group_id, "measured", False)
    try:
        with session_settings(
            warehouse.spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}
        ):
            yield cost
    finally:
        jvm_context.clearJobGroup()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = warehouse.spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    cost.read = sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
    cost.written = count_stored_rows() - initial_row_count


def test_flight_updates_and_key_repair_write_only_changed_rows(spark):
    raw_tables = read_extracts(spark, get_data_folder("sf0.01"))
    (_, day1_tables), (_, day2_tables) = read_daily_extracts(
        spark, get_data_folder("sf0.01")
    )
    warehouse = build_scratch_mart(spark, day1_tables, DIMENSIONS)
    with warehouse.load() as load:
        stage_tables(load, raw_tables, ["flights"])
        upsert_dimensions(load, day2_tables)
    fact_count = warehouse.read(FACT_BOARDINGS.name).count()
    updated_flights_df = raw_tables["flight_updates"].select("flight_id").distinct()

    with cost_of(warehouse, FACT_BOARDINGS) as fact_cost, cost_of(
        warehouse, STAGED_FLIGHTS
    ) as staging_cost:
        with warehouse.load() as load:
            rebuilt_count = apply_flight_updates(
                load, raw_tables["flight_updates"], day1_tables, without=["date"]
            )
    assert staging_cost.written == updated_flights_df.count()
    assert (
        0
        < fact_cost.written
        == rebuilt_count + updated_flights_df.count()
        < fact_count / 4
    )

    with cost_of(warehouse, FACT_BOARDINGS) as fact_cost, warehouse.load() as load:
        repaired_count = repair_missing_keys(load, day2_tables).count()
    assert 0 < fact_cost.written == 2 * repaired_count < fact_count / 2


def test_small_upsert_into_large_passenger_dimension_has_bounded_io(spark, warehouse):
    def make_tickets(ids_df, ticket_no):
        passenger_id = F.lpad("id", 10, "0").alias("passenger_id")
        return ids_df.select(
            passenger_id,
            F.lit(ticket_no).alias("ticket_no"),
            F.lit("{}").alias("contact_data"),
        )

    with warehouse.load() as load:
        existing_df = make_tickets(
            spark.range(LARGE_TABLE_ROWS, numPartitions=2), "T1"
        ).withColumnRenamed("ticket_no", "last_ticket_no")
        conform_insert(load, DIM_PASSENGER, existing_df)
    batch_df = materialize(
        make_tickets(
            spark.range(7, 2 * LARGE_TABLE_ROWS, LARGE_TABLE_ROWS - 9), "T2"
        ).withColumn("passenger_name", F.lit("ANN"))
    )
    with cost_of(warehouse, DIM_PASSENGER) as cost, warehouse.load() as load:
        merge_tickets(load, batch_df)
    assert (cost.written, 0 < cost.read < MAX_ROWS_SCANNED) == (3, True)
    assert warehouse.read(DIM_PASSENGER.name).count() == LARGE_TABLE_ROWS + 1


def test_small_fact_append_with_large_ticket_table_has_bounded_io(spark, warehouse):
    def make_ticket_segments(ids_df):
        columns = [
            "lpad(id, 13, '0') AS ticket_no",
            "lpad(id, 10, '0') AS passenger_id",
            "1L AS flight_id",
        ]
        return materialize(
            ids_df.selectExpr(*columns, "'Economy' AS fare_conditions", "1 AS amount")
        )

    tickets_df = make_ticket_segments(spark.range(LARGE_TABLE_ROWS, numPartitions=2))
    segments_df = make_ticket_segments(
        spark.range(LARGE_TABLE_ROWS - 3, LARGE_TABLE_ROWS)
    )
    flight_df = local_frame(spark, [(1, *[None] * 9)], COLUMNS["flights"])
    with warehouse.load() as load:
        conform_insert(load, DIM_PASSENGER, tickets_df)
    staged_tables = {"tickets": tickets_df, "flights": clean_flights(flight_df)}
    stream = append_facts(
        segments_df, warehouse, staged_tables, get_missing_roles([DIM_PASSENGER])
    )
    with cost_of(warehouse, FACT_BOARDINGS) as cost, warehouse.load() as load:
        stream.load_batch(load, segments_df.drop("passenger_id"))
    assert (cost.written, 0 < cost.read < MAX_ROWS_SCANNED) == (3, True)
    assert (
        warehouse.read(FACT_BOARDINGS.name).dropna(subset="passenger_sk").count() == 3
    )


def make_delay_messages(ids_df):
    """Build one delay message per ID for a single airport, with consecutive IDs a minute apart and two per flight."""
    return materialize(
        ids_df.selectExpr(
            "id AS update_id",
            "id div 2 AS flight_id",
            "timestamp_seconds(60 * id) AS changed_at",
            "'DELAYED' AS status",
            "1D AS departure_delay_minutes",
            "'HUB' AS departure_airport",
        )
    )


def test_small_merge_into_large_flight_state_has_bounded_io(spark, warehouse):
    with warehouse.load() as load:
        conform_insert(
            load,
            FLIGHT_STATE,
            make_delay_messages(
                spark.range(0, 2 * LARGE_TABLE_ROWS, 2, numPartitions=2)
            ),
        )
    for _ in range(2):
        with cost_of(warehouse, FLIGHT_STATE) as cost, warehouse.load() as load:
            merge_flight_state(
                load,
                make_delay_messages(
                    spark.range(LARGE_TABLE_ROWS, LARGE_TABLE_ROWS + 6)
                ),
            )
        assert (cost.written, 0 < cost.read < MAX_ROWS_SCANNED) == (3, True)


def test_extending_long_disruption_episode_has_bounded_io(spark, warehouse):
    with warehouse.load() as load:
        extend_episodes(load, make_delay_messages(spark.range(LARGE_TABLE_ROWS + 1)))
    with cost_of(warehouse, DISRUPTION_EPISODES) as cost, warehouse.load() as load:
        extend_episodes(
            load,
            make_delay_messages(
                spark.range(LARGE_TABLE_ROWS - 1, LARGE_TABLE_ROWS + 4)
            ),
        )
    assert (cost.written, 0 < cost.read < MAX_ROWS_SCANNED) == (2, True)
    counts_df = warehouse.read(DISRUPTION_EPISODES.name).select(
        "messages", "flight_count"
    )
    assert collect_sorted_rows(counts_df) == [
        (LARGE_TABLE_ROWS + 4, LARGE_TABLE_ROWS // 2 + 2)
    ]
