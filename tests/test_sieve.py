"""Test the Bloom filter and joins that minimize shuffling of large rows."""

import pytest

from proofmill.operators.sieve import BloomFilter, join_with_minimal_shuffle
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plans import count_shuffled_rows


def names(spark, start, stop, step=1):
    return spark.range(start, stop, step).selectExpr(
        "concat('files/', id, if(id % 4 = 0, '.jpg', '.png')) AS name"
    )


@pytest.mark.parametrize(
    "max_bytes, most", [(10**6, 0.004), (25_600, 0.015), (6400, 0.8)]
)
def test_bloom_filter_has_no_false_negatives_and_expected_false_positive_rate(
    spark, max_bytes, most
):
    keys_df = names(spark, 0, 20_000)
    absent_keys_df = names(spark, 20_000, 320_000)
    bloom = BloomFilter(keys_df, max_bytes)
    num_false_positives = bloom.passed(absent_keys_df).count()
    assert (
        bloom.bytes <= max_bytes
        and bloom.false_positive_share < most
        and bloom.refused(keys_df).isEmpty()
    )
    assert num_false_positives / 300_000 == pytest.approx(
        bloom.false_positive_share, rel=0.2
    )


def test_empty_bloom_filter_rejects_all_keys(spark):
    bloom = BloomFilter(names(spark, 0, 0))
    assert (
        bloom.false_positive_share == 0
        and bloom.refused(names(spark, 0, 9)).count() == 9
    )


@pytest.mark.parametrize(
    "how, broadcast_bytes, fewest, most",
    [
        ("inner", 10**7, 0, 0),
        ("inner", 50_000, 0, 0),
        ("inner", 0, 4000, 4200),
        ("left", 0, 4000, 4200),
    ],
    ids=["broadcast", "corrected", "shuffled", "left"],
)
def test_join_is_exact_and_shuffles_only_matches_and_false_positives(
    spark, how, broadcast_bytes, fewest, most
):
    null_key_df = spark.sql("SELECT string(NULL) AS name")
    large_df = (
        names(spark, 0, 40_000)
        .union(null_key_df)
        .selectExpr("*", "md5(name) AS content")
    )
    lookup_df = names(spark, 0, 50_000, 10).union(null_key_df)
    lookup_df = lookup_df.selectExpr(
        "*", "if(name LIKE '%000.%', NULL, endswith(name, '.jpg')) AS is_photo"
    )
    joined_df = join_with_minimal_shuffle(
        large_df,
        lookup_df,
        "name",
        how,
        {"is_photo": "endswith(name, '.jpg')"},
        broadcast_bytes,
    )
    assert_same_rows(
        [row.asDict() for row in joined_df.collect()],
        collect_rows(large_df.join(lookup_df, "name", how)),
    )
    assert fewest <= count_shuffled_rows(joined_df, "content") <= most
