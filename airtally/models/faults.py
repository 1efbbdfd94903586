"""Detect instrument faults with a classifier trained on technicians' labels.

Faults appear as readings that are off-scale or negative, stuck at a constant value, sharply
different from the surrounding hours, or inconsistent with the network and the other items.
Ratios are log-transformed to make them comparable across items.
"""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.clock import hour_number
from airtally.items import ITEMS, columns
from airtally.operators.cleaning import filter_known_station_and_time
from airtally.operators.joins import prepare_lookup_table, join_sparse
from airtally.operators.timeline import hourly_values, assign_overlapping_blocks
from airtally.scale import OFF_SCALE
from airtally.sources.folders import materialize

CONTEXT_HOURS = 4
# Size in hours of the time blocks used to join readings to their surrounding hours.
_CONTEXT_BLOCK = 96

_READING_KEY = ["station", "measured_at", "place"]

# SQL expressions for the classifier's features. Each is null when it cannot be computed.
_FEATURES = {
    "impossible": f"int(level = {OFF_SCALE} OR lowest < 0)",
    "zero": "int(lowest = 0)",
    "standstill": "greatest(same_before, same_after)",
    "repeats": "same_before + same_after",
    "jump": "abs(ln(value) - adjacent)",
    "swing": "abs(ln(value) - surrounding)",
    "against_network": "abs(surprise)",
    "against_other_items": "abs(surprise - others)",
    "against_both": "least(abs(surprise), abs(surprise - others))",
    "item_place": "place",
}


def _per_item_array(template: str) -> Column:
    """Build an array column by applying the SQL ``template`` to each item, in item order."""
    return F.expr(
        f"array({', '.join(template.format(item=name) for name in columns())})"
    )


def _labelled_readings(graded: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the value and level of each labelled reading; ``place`` is the item index."""
    label_keys = labels.select(_READING_KEY).distinct()
    value, level = (
        F.get(_per_item_array(template), "place")
        for template in ("{item}", "{item}_quality")
    )
    return (
        join_sparse(graded, label_keys, ["station", "measured_at"], labels.count())
        .groupBy(*_READING_KEY)
        .agg(
            F.max(value).alias("value"),
            F.min(value).alias("lowest"),
            F.max(level).alias("level"),
        )
        .withColumn("hour", hour_number("measured_at"))
    )


def _with_context_features(readings: DataFrame, hourly: DataFrame) -> DataFrame:
    """Add features comparing each reading with its instrument's values in the surrounding hours.

    Joining on time blocks co-locates a reading with all its context hours, so it is shuffled once
    rather than once per hour.
    """
    blocks = assign_overlapping_blocks(
        hourly, F.col("hour"), _CONTEXT_BLOCK, before=CONTEXT_HOURS, after=CONTEXT_HOURS
    )
    context_df = blocks.select(
        "station", "block", F.col("hour").alias("nearby_hour"), *columns()
    )
    # Sum in hour order so that floating-point rounding does not depend on row order.
    log_sum_expr = " + ".join(
        f"zeroifnull(max(ln(other)) FILTER (WHERE offset = {offset}))"
        for offset in range(-CONTEXT_HOURS, CONTEXT_HOURS + 1)
        if offset
    )
    count_expr = "count(ln(other)) FILTER (WHERE offset != 0)"
    return (
        readings.withColumn("block", F.floor(F.col("hour") / _CONTEXT_BLOCK))
        .join(context_df, ["station", "block"])
        .withColumn("offset", F.expr("nearby_hour - hour"))
        .filter(F.abs("offset") <= CONTEXT_HOURS)
        .select(*readings.columns, "offset", _per_item_array("{item}").alias("values"))
        .selectExpr("*", "values[place] AS other", "abs(other - value) < 1e-9 AS same")
        .groupBy(*readings.columns)
        .agg(
            F.expr("count_if(same AND offset < 0) AS same_before"),
            F.expr("count_if(same AND offset > 0) AS same_after"),
            F.expr("avg(ln(other)) FILTER (WHERE abs(offset) = 1) AS adjacent"),
            F.expr(f"try_divide({log_sum_expr}, {count_expr}) AS surrounding"),
            *(
                F.expr(f"max(values[{index}]) FILTER (WHERE offset = 0) AS {name}")
                for index, name in enumerate(columns())
            ),
        )
    )


def _with_residual_features(readings: DataFrame, hourly: DataFrame) -> DataFrame:
    """Add log residuals from the network estimate for each reading and its station's other items."""
    log_mean_exprs = (
        F.expr(f"avg(ln({name})) AS {name}_network") for name in columns()
    )
    network_means = prepare_lookup_table(
        materialize(hourly.groupBy("hour").agg(*log_mean_exprs))
    )
    offset_exprs = (
        F.expr(f"avg(ln({name}) - {name}_network) AS {name}_usual")
        for name in columns()
    )
    station_offsets = prepare_lookup_table(
        materialize(
            hourly.join(network_means, "hour").groupBy("station").agg(*offset_exprs)
        )
    )
    return (
        readings.join(network_means, "hour")
        .join(station_offsets, "station")
        .withColumns(
            {
                "expected": _per_item_array("{item}_network + {item}_usual"),
                "surprises": _per_item_array(
                    "ln({item}) - {item}_network - {item}_usual"
                ),
            }
        )
        .selectExpr(
            "*",
            "ln(value) - expected[place] AS surprise",
            "array_sort(filter(surprises, (s, i) -> s IS NOT NULL AND i != place)) AS rest",
            "get(rest, int(size(rest) / 2)) AS others",
        )
    )


def score_faults(graded: DataFrame, labels: DataFrame, test_year: int) -> DataFrame:
    """Train on labels before ``test_year`` and assign the rest a ``fault_score`` from 0 to 1.

    Labels with a null ``faulty`` value or no matching reading are dropped.
    """
    labels = (
        filter_known_station_and_time(labels)
        .withColumn(
            "place", F.array_position(F.lit(list(ITEMS)), F.col("item")).cast("int") - 1
        )
        .filter("faulty IS NOT NULL AND place >= 0")
    )
    hourly = hourly_values(graded, stored=True)
    enriched = _with_residual_features(
        _with_context_features(_labelled_readings(graded, labels), hourly), hourly
    )
    features = enriched.selectExpr(
        *_READING_KEY,
        *(f"coalesce({expr}, -1D) AS {name}" for name, expr in _FEATURES.items()),
    )
    dataset = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(materialize(labels.join(features, _READING_KEY)))

    is_test = F.year("measured_at") >= test_year
    train_df = dataset.filter(~is_test).withColumn(
        "label", F.col("faulty").cast("double")
    )
    if train_df.select("label").distinct().count() < 2:
        # Training requires both classes; fall back to flagging off-scale or negative readings.
        scored = dataset.withColumn("fault_score", F.greatest("impossible", F.lit(0.0)))
    else:
        classifier = RandomForestClassifier(
            numTrees=40, maxDepth=6, minInstancesPerNode=3, seed=0
        )
        predictions = classifier.fit(train_df).transform(dataset)
        scored = predictions.withColumn(
            "fault_score", vector_to_array(F.col("probability"))[1]
        )
    return scored.filter(is_test).select("label_id", "item", "faulty", "fault_score")
