"""Reconciling duplicate deliveries, revisions and fault labels into one value per reading.

For each station and timestamp, the latest revision takes precedence: an upsert replaces the whole
record and a delete removes it. Without a revision, each item takes its largest valid reading among
the most recently received deliveries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import month_start
from airtally.items import ITEMS, columns
from airtally.operators.cleaning import filter_known_station_and_time
from airtally.operators.deliveries import RECORD_KEY, validate_revisions
from airtally.operators.grading import grade_and_mask
from airtally.operators.reshape import aggregate_by_item, per_item, unpivot_items
from airtally.operators.spreading import Size, repartition_skew_aware
from airtally.scale import Scale

# Per-item template. Ties in precedence are broken by the largest reading; nulls sort lowest.
_LATEST_VALUE_EXPR = "max(struct(precedence, {item}))"


def build_record_versions(
    measurements: DataFrame, revisions: DataFrame, scale: Scale
) -> DataFrame:
    """Union deliveries and valid revisions, add ``precedence`` and mask invalid readings."""
    deliveries = filter_known_station_and_time(measurements).selectExpr(
        *RECORD_KEY,
        "struct(false AS is_revision, received_at AS known_at, 0L AS revision_id) AS precedence",
        *columns(),
    )
    valid_revisions = (
        validate_revisions(revisions)
        .filter("reason IS NULL")
        .selectExpr(
            *RECORD_KEY,
            "struct(true AS is_revision, issued_at AS known_at, revision_id) AS precedence",
            *(
                f"IF(change_kind = 'upsert', {name}, NULL) AS {name}"
                for name in columns()
            ),
        )
    )
    return grade_and_mask(deliveries.union(valid_revisions), scale).drop(
        *columns("quality")
    )


def ratify(
    versions: DataFrame, fault_labels: DataFrame, max_size: Size | None = None
) -> DataFrame:
    """Resolve versions to one ``<item>_value`` and ``<item>_rejected`` per station and timestamp.

    A reading is rejected if more technicians label it faulty than not. ``max_size`` is an upper
    bound on the combined input size, which can avoid an extra scan; see ``repartition_skew_aware``.
    """
    vote = F.when(F.col("faulty"), 1).when(~F.col("faulty"), -1)
    fault_votes = filter_known_station_and_time(fault_labels).select(
        *RECORD_KEY, "item", vote.alias("vote")
    )
    net_votes = (F.sum(F.when(F.col("item") == item, F.col("vote"))) for item in ITEMS)
    versions_and_votes = versions.unionByName(fault_votes, allowMissingColumns=True)
    return (
        repartition_skew_aware(versions_and_votes, *RECORD_KEY, at_most=max_size)
        .groupBy(*RECORD_KEY)
        .agg(
            *per_item(value=_LATEST_VALUE_EXPR + ".{item}"),
            *(
                (F.zeroifnull(net_vote) > 0).alias(name)
                for net_vote, name in zip(net_votes, columns("rejected"))
            ),
        )
        .filter(F.coalesce(*columns("value")).isNotNull())
    )


def select_ratified_readings(records: DataFrame, *, rejected: bool) -> DataFrame:
    """Unpivot accepted or rejected ``ratify`` readings to ``item``, station, time and ``value``."""
    rejection_flags = F.array(*columns("rejected"))
    readings = unpivot_items(
        records.filter(F.array_contains(rejection_flags, rejected)),
        RECORD_KEY,
        value="{item}_value",
        rejected="{item}_rejected",
    )
    return readings.filter(F.isnotnull("value") & (F.col("rejected") == rejected)).drop(
        "rejected"
    )


def get_first_and_final_values(versions: DataFrame) -> DataFrame:
    """Return ``<item>_first`` (as of month end) and ``<item>_final`` per station and timestamp."""
    next_month = F.add_months(month_start("measured_at"), 1)
    return (
        repartition_skew_aware(versions, *RECORD_KEY)
        .withColumn("in_time", F.to_date("precedence.known_at") < next_month)
        .groupBy(*RECORD_KEY)
        .agg(
            *per_item(first=f"({_LATEST_VALUE_EXPR} FILTER (WHERE in_time)).{{item}}"),
            *per_item(final=_LATEST_VALUE_EXPR + ".{item}"),
        )
    )


def restated_readings(first_and_final: DataFrame) -> DataFrame:
    """Return readings that were ``added``, ``withdrawn`` or ``changed`` after month end."""
    readings = unpivot_items(
        first_and_final,
        RECORD_KEY,
        first_value="{item}_first",
        final_value="{item}_final",
    )
    change_type = F.expr(
        "nvl2(first_value, nvl2(final_value, 'changed', 'withdrawn'), 'added')"
    )
    return readings.filter("first_value IS DISTINCT FROM final_value").withColumn(
        "change", change_type
    )


def restatement_summary(first_and_final: DataFrame) -> DataFrame:
    """Compute change counts and the first and final means per item, station and month."""
    return aggregate_by_item(
        first_and_final,
        ["station", month_start("measured_at").alias("month")],
        added="count_if({item}_first IS NULL AND {item}_final IS NOT NULL)",
        withdrawn="count_if({item}_first IS NOT NULL AND {item}_final IS NULL)",
        changed="count_if({item}_first != {item}_final)",
        unchanged="count_if({item}_first = {item}_final)",
        first_mean="avg({item}_first)",
        final_mean="avg({item}_final)",
    ).filter("first_mean IS NOT NULL OR final_mean IS NOT NULL")
