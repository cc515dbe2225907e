"""Check that user content profiles are aggregated with a bounded number of ratings per task."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfrank.models.content import content_profiles
from shelfrank.operators.relational import small_table
from tests.support import assert_same_rows, settings


@pytest.mark.parametrize(
    "long_row", [100, 2], ids=["whole histories", "histories in pieces"]
)
def test_profiles_are_exact_and_partitions_are_sized_by_rating_count(spark, long_row):
    rows = [(i // 5, i % 13, 1.0 + i % 4, 1 + i % 2) for i in range(1_000)]
    ratings_df = small_table(
        spark, rows, "user_id long, product_id long, rating double, n_rows long"
    )
    features_expr = "slice(array(struct(string(id % 3) AS feature, 0.5D AS value)), 1, int(id > 0)) AS features"
    sums, weights = Counter(), Counter()
    for user, product, rating, n_rows in rows:
        weights[user] += rating * n_rows * (product < 12)
        sums[user, str(product % 3)] += 0.5 * rating * n_rows * (0 < product < 12)
    with settings(
        spark,
        {"spark.shelfrank.shard_ratings": 100, "spark.shelfrank.long_row": long_row},
    ):
        profiles = content_profiles(
            ratings_df, spark.range(12).selectExpr("id AS product_id", features_expr)
        )
        actual = profiles.withColumn("task", spark_partition_id()).collect()
    expected = [
        (user, feature, value / (weights[user] + 1e-9))
        for (user, feature), value in sums.items()
        if value
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    if long_row == 100:
        assert max(Counter(row.task for row in actual).values()) < len(actual) / 5
