"""History of data the daily refresh overwrites: an insert-only ticket archive, snapshot diffs, and SCD2 passengers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import concat_true_condition_names, normalize_label
from starmart.functions.times import epoch_hour
from starmart.operators.inserts import insert_new_rows, truncate_and_reload
from starmart.operators.ordered import (
    Ordering,
    apply_ordered_transform,
    get_latest_per_key,
    with_running_totals,
    with_lag_and_lead,
)
from starmart.operators.skew import skew_join
from starmart.plans.dimensions import PASSENGER_ATTRIBUTES, with_contacts
from starmart.plans.staging import read_staged_tables
from starmart.scratch import materialize
from starmart.sources.extracts import COLUMNS, EXTRACT_TIME, ONE_DAY, read_extracts
from starmart.sources.warehouse import Load, Table, create_scratch_warehouse

TICKET_ARCHIVE = Table(
    "history.tickets", f"{COLUMNS['tickets']}, load_timestamp timestamp"
)
PASSENGER_HISTORY = Table(
    "history.passengers",
    "passenger_id string, version_no int, passenger_name string, email string, phone string, valid_from timestamp, "
    "valid_to timestamp",
)


def archive_tickets(load: Load, tickets_df: DataFrame) -> int:
    """Insert new tickets into the archive unmodified and return the number inserted."""
    return insert_new_rows(load, TICKET_ARCHIVE, tickets_df, "ticket_no")


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the inserts, deletes and updates between two snapshots with the same columns and a unique ``key``.

    For updates, ``changed_columns`` lists the columns that differ. Comparisons are null-safe.
    """
    value_columns = [column for column in old_df.columns if column != key]
    before, after = F.col("before"), F.col("after")
    joined_df = old_df.select(key, F.struct(*value_columns).alias("before")).join(
        new_df.select(key, F.struct(*value_columns).alias("after")), key, "full"
    )
    change_type = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    changed_columns = concat_true_condition_names(
        {column: ~before[column].eqNullSafe(after[column]) for column in value_columns}
    )
    return joined_df.filter(~before.eqNullSafe(after)).select(
        key,
        change_type.alias("change_type"),
        F.when(change_type == "update", changed_columns).alias("changed_columns"),
    )


def build_passenger_versions(
    tickets_df: DataFrame, bookings_df: DataFrame
) -> DataFrame:
    """Build SCD Type 2 rows, one for each period in which a passenger booked with the same name and contact details.

    If a passenger has several tickets with the same booking time, the highest ticket number is used.
    """
    tickets_df = tickets_df.dropna(subset=["passenger_id", "book_ref"])
    details_df = with_contacts(tickets_df).select(
        "ticket_no", "book_ref", "passenger_id", *PASSENGER_ATTRIBUTES
    )
    joined_df = skew_join(
        details_df, bookings_df.select("book_ref", "book_date").dropna(), "book_ref"
    )
    deduplicated_df = get_latest_per_key(
        joined_df.drop("book_ref"), ["passenger_id", "book_date"], ["ticket_no"]
    ).drop("ticket_no")

    def build_versions(df: DataFrame, ordering: Ordering) -> DataFrame:
        lagged_df = with_lag_and_lead(df, ordering, PASSENGER_ATTRIBUTES)
        changes_df = lagged_df.filter(
            ~F.struct(*PASSENGER_ATTRIBUTES).eqNullSafe(F.col("previous"))
        ).drop("previous", "next")
        versioned_df = with_running_totals(
            changes_df, ordering, {"version_no": F.lit(1)}
        )
        return with_lag_and_lead(versioned_df, ordering, ["book_date"]).select(
            "passenger_id",
            F.col("version_no").cast("int"),
            *PASSENGER_ATTRIBUTES,
            F.col("book_date").alias("valid_from"),
            F.col("next.book_date").alias("valid_to"),
        )

    by_booking_time = Ordering(["passenger_id"], ["book_date"], epoch_hour("book_date"))
    return apply_ordered_transform(
        deduplicated_df, by_booking_time, build_versions, keys_from=tickets_df
    )


def rebuild_passenger_history(load: Load, staged: Mapping[str, DataFrame]) -> int:
    """Truncate and reload the passenger history and return the number of versions."""
    return truncate_and_reload(
        load,
        PASSENGER_HISTORY,
        build_passenger_versions(staged["tickets"], staged["bookings"]),
    )["rows"]


def join_version_as_of(
    df: DataFrame, timestamp_column: str, versions_df: DataFrame
) -> DataFrame:
    """As-of join distinct rows to the passenger version valid at ``timestamp_column``; nulls before the first version.

    A range join on the validity interval would compare each row with every version of its passenger. Instead, rows and
    versions are unioned and ordered by time, so a running count of version starts gives each row's version number.
    """
    version_starts_df = versions_df.select(
        "passenger_id",
        F.col("valid_from").alias(timestamp_column),
        F.lit(False).alias("is_question"),
    )
    timeline_df = df.withColumn("is_question", F.lit(True)).unionByName(
        version_starts_df, allowMissingColumns=True
    )

    def assign_version_numbers(events_df: DataFrame, ordering: Ordering) -> DataFrame:
        version_start_flag = (~F.col("is_question")).cast("int")
        running_counts_df = with_running_totals(
            events_df, ordering, {"version_no": version_start_flag}
        ).filter("is_question")
        return running_counts_df.select(*df.columns, F.col("version_no").cast("int"))

    by_event_time = Ordering(
        ["passenger_id"],
        [timestamp_column, "is_question", *df.columns],
        epoch_hour(timestamp_column),
    )
    versioned_df = materialize(
        apply_ordered_transform(timeline_df, by_event_time, assign_version_numbers)
    )
    enriched_df = skew_join(
        versioned_df,
        versions_df.drop("valid_from", "valid_to"),
        ["passenger_id", "version_no"],
        "left",
    )
    return enriched_df.select(*versioned_df.columns, *PASSENGER_ATTRIBUTES).replace(
        0, None, "version_no"
    )


def insert_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the insert-only ticket archive after loading both daily extracts and replaying the second on day three."""
    warehouse = create_scratch_warehouse(spark)
    for day_offset, next_day in enumerate((False, True, True)):
        with warehouse.load(EXTRACT_TIME + day_offset * ONE_DAY) as load:
            archive_tickets(load, read_extracts(spark, source_dir, next_day)["tickets"])
    return warehouse.read(TICKET_ARCHIVE.name)


def ticket_snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diff the two daily ticket extracts, ignoring case and surrounding spaces in passenger names."""
    old_df, new_df = (
        read_extracts(spark, source_dir, next_day)["tickets"].withColumn(
            "passenger_name", normalize_label("passenger_name")
        )
        for next_day in (False, True)
    )
    return diff_snapshots(old_df, new_df, "ticket_no")


def passenger_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the stored history of passenger names and contact details, with validity intervals by booking time."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.load() as load:
        rebuild_passenger_history(load, read_staged_tables(spark, source_dir))
    return warehouse.read(PASSENGER_HISTORY.name)
