"""Running booking counts and revenue over sliding windows of booking time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import money_total
from starmart.operators.inserts import truncate_and_reload
from starmart.plans.staging import clean_bookings
from starmart.sources.warehouse import Load, Table, Warehouse
from starmart.streaming.sinks import StreamLoad

BOOKING_WINDOWS = Table(
    "live.booking_windows",
    "window_start timestamp, booking_count bigint, takings decimal(20,2)",
)

WINDOW_DURATION = "24 hours"
SLIDE_DURATION = "6 hours"


def track_booking_windows(bookings: DataFrame, warehouse: Warehouse) -> StreamLoad:
    """Maintain booking counts and revenue per sliding window in ``BOOKING_WINDOWS``.

    There is no watermark, so late bookings always update their windows. State grows by four rows per calendar day,
    which is small enough to overwrite the table on every batch.
    """
    window_totals = (
        clean_bookings(bookings)
        .groupBy(F.window("book_date", WINDOW_DURATION, SLIDE_DURATION))
        .agg(
            F.count("*").alias("booking_count"),
            money_total("total_amount").alias("takings"),
        )
        .withColumn("window_start", F.col("window.start"))
    )

    def write_batch(load: Load, batch: DataFrame) -> int:
        return truncate_and_reload(load, BOOKING_WINDOWS, batch)["rows"]

    return StreamLoad(
        "track_booking_windows", window_totals, warehouse, write_batch, "complete"
    )
