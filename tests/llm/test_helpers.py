import operator
import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airtally.llm import shuffling
from airtally.llm.arrays import rebatch_by_text_size
from airtally.llm.columns import running
from airtally.llm.shuffling import KeyRanges, salted_join
from airtally.llm.words import WORDS_AND_PUNCTUATION, hash_words
from airtally.session import configured


@settings(deadline=None)
@given(st.lists(st.text("ab \n.!é\x00", max_size=40), max_size=6))
def test_word_hashes_match_iff_words_match(texts):
    expected = [re.findall(r"[abé]+|[.!\x00]+", text) for text in texts]
    hashes, offsets = hash_words(
        pa.array(["skipped", *texts])[1:], WORDS_AND_PUNCTUATION
    )
    assert offsets.tolist() == [0, *accumulate(map(len, expected))]
    words = [word for text_words in expected for word in text_words]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_rebatching_is_independent_of_input_batch_size():
    texts = pa.table({"text": ["x" * (n * 7 % 40) for n in range(200)]})
    sizes = [
        [len(batch) for batch in rebatch_by_text_size(texts.to_batches(n), 100)]
        for n in (1, 7, 500)
    ]
    assert sizes[0] == sizes[1] == sizes[2]
    assert sum(sizes[0]) == 200 and len(sizes[0]) > 30


def test_running_totals(spark):
    sizes = (0, 1, 2, 3, 8, 9, 70)
    arrays_df = spark.createDataFrame(
        [(list(range(n)),) for n in sizes], "a array<int>"
    )
    for values, totals in arrays_df.select(
        "a", running(F.col("a"), operator.add)
    ).collect():
        assert totals == list(accumulate(values))


def test_key_ranges_are_balanced_capped_and_independent_of_partitioning(
    spark, monkeypatch
):
    df = spark.range(-10_000, 10_000, numPartitions=2)
    ranges = KeyRanges.balanced(df, "id", F.lit(3), 6_000)
    assert ranges == KeyRanges.balanced(df.repartition(5), "id", F.lit(3), 6_000)
    partition_ids = [row[0] for row in df.select(ranges.part("id")).collect()]
    assert partition_ids == sorted(partition_ids) and set(partition_ids) == set(
        range(len(ranges))
    )
    assert 9 <= len(ranges) <= 12 and max(Counter(partition_ids).values()) < 3_200
    monkeypatch.setattr(shuffling, "MAX_RANGES", 3)
    assert len(KeyRanges.balanced(df, "id", F.lit(3), 6_000)) <= 4


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(9_000, numPartitions=2).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(9_000, numPartitions=2).selectExpr(
        "id AS key", "2 * id AS value"
    )
    shuffle_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, shuffle_join_conf):
        joined_df = salted_join(skewed_df, lookup_df, "key", "id").withColumn(
            "task", F.spark_partition_id()
        )
        result = joined_df.collect()
    assert len(result) == 9_000 and all(row.value == 2 * row.key for row in result)
    assert max(Counter(row.task for row in result).values()) < 1_000
