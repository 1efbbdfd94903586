"""Reconciliation of late-arriving, duplicate, corrected and deleted records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import month_start, seconds_between
from airtally.items import MISSING_CODE, columns
from airtally.operators.cleaning import filter_known_station_and_time
from airtally.operators.spreading import repartition_skew_aware

RECORD_KEY = ("station", "measured_at")


def latest_deliveries(measurements: DataFrame) -> DataFrame:
    """Deduplicate by station and timestamp, keeping the last received record unchanged.

    ``deliveries`` counts the records received for each key. Ties on ``received_at`` are broken by
    the records' values, so the result does not depend on row order.
    """
    sort_key = F.struct("received_at", *columns(), "latitude", "longitude", "address")
    return (
        repartition_skew_aware(filter_known_station_and_time(measurements), *RECORD_KEY)
        .groupBy(*RECORD_KEY)
        .agg(F.max(sort_key).alias("latest"), F.count("*").alias("deliveries"))
        .select(*RECORD_KEY, "latest.*", "deliveries")
        .select(*measurements.columns, "deliveries")
    )


def delivery_delays(
    measurements: DataFrame, deadline_hours: Sequence[int] = (1, 6, 72)
) -> DataFrame:
    """Summarise delivery latency per station and month.

    ``within_<n>h`` is the share of records received within n hours. ``early`` counts records
    received before their measurement time, which indicates clock skew.
    """
    delay = seconds_between(F.col("measured_at"), F.col("received_at"))
    return (
        filter_known_station_and_time(measurements)
        .withColumn("delay", delay.cast("double"))
        .groupBy("station", month_start("measured_at").alias("month"))
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count_if(delay < 0) AS early"),
            *(
                F.expr(f"avg(int(delay <= {3600 * n})) AS within_{n}h")
                for n in deadline_hours
            ),
            F.expr("max(delay) / 3600 AS longest_hours"),
        )
    )


def validate_revisions(revisions: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid revisions."""
    reason = F.expr(f"""
        CASE WHEN change_kind IS NULL OR change_kind NOT IN ('upsert', 'delete') THEN 'unknown_kind'
             WHEN measured_at IS NULL THEN 'unknown_time'
             WHEN station IS NULL OR station = {MISSING_CODE} THEN 'unknown_station'
        END""")
    return revisions.withColumn("reason", reason)


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the last issued revision per station and timestamp, breaking ties by highest id."""
    order_cols = ("issued_at", "revision_id")
    value_cols = [
        name for name in revisions.columns if name not in (*RECORD_KEY, *order_cols)
    ]
    return (
        revisions.groupBy(*RECORD_KEY)
        .agg(F.max(F.struct(*order_cols, *value_cols)).alias("winner"))
        .select(*RECORD_KEY, "winner.*")
    )
