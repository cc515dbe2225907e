"""Test ordering, skew handling and the shared checkpoint directory."""

from fractions import Fraction
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc

from shelfrank.operators.ordering import (
    exact_quantiles,
    top_k_each,
    top_k,
    with_group_position,
)
from shelfrank.operators.ranking import top_k_from_global_ranking
from shelfrank.operators.relational import (
    skew_safe_join,
    number_duplicates,
    small_table,
)
from shelfrank.plans import purchase_log
from shelfrank.plans.purchase_log_sql import CLEAN_TRANSACTIONS
from shelfrank.session import materialize, get_checkpoint_dir
from tests.support import assert_same_rows, run_sql, settings


@pytest.fixture
def many_ranges(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


def test_group_positions_are_contiguous_across_range_partitions(spark, many_ranges):
    df = spark.range(3_000).selectExpr("id", "IF(id < 2500, 0, id % 5 + 1) AS group")
    expected = df.selectExpr(
        "id",
        "row_number() OVER (PARTITION BY group ORDER BY id DESC) - 1",
        "count(*) OVER (PARTITION BY group)",
    )
    positions_df = with_group_position(df, ["group"], [desc("id")])
    assert_same_rows(positions_df.select("id", "position", "group_size"), expected)
    top_k_df = top_k(df, ["group"], ["id"], 1_200).filter("group = 0")
    assert_same_rows(
        top_k_df.select("id", "rank"), [(id, id + 1) for id in range(1_200)]
    )


def test_weighted_quantiles_match_numpy(spark, many_ranges):
    rng = np.random.default_rng(3)
    values = rng.integers(-50, 50, 400) / 4
    weights = rng.integers(1, 4, 400)
    levels = {f"q{n}": Fraction(n, 20) for n in range(21)}
    df = small_table(spark, zip(values, weights), "value double, weight bigint")
    expected = np.quantile(
        np.repeat(values, weights), [float(level) for level in levels.values()]
    )
    assert list(
        exact_quantiles(df, [], "value", levels, "weight").first()
    ) == pytest.approx(expected)


def test_large_duplicate_group_is_numbered_without_gaps(spark):
    numbered = number_duplicates(
        spark.range(250_001).selectExpr("IF(id = 0, NULL, 'same') AS value")
    )
    stats = numbered.groupBy("value").agg(
        count("*"), count_distinct("copy_no"), F.max("copy_no")
    )
    assert_same_rows(stats, [("same", 250_000, 250_000, 249_999), (None, 1, 1, 0)])


def test_global_ranking_returns_top_k_despite_many_exclusions(spark):
    scores = spark.range(3_000).selectExpr("id AS product_id", "double(-id) AS score")
    excluded = spark.range(2_000).selectExpr("'picky' AS user_id", "id AS product_id")
    actual = top_k_from_global_ranking(
        small_table(spark, [("picky", 2), ("easy", 1)], "user_id string, k int"),
        scores,
        excluded,
    )
    assert_same_rows(
        actual.drop("score"), [("picky", 1, 2_000), ("picky", 2, 2_001), ("easy", 1, 0)]
    )


def test_skew_safe_join_with_aggregate_lets_aqe_split_hot_key(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        df = spark.range(0, 100_000, 1, 8).selectExpr(
            "IF(id % 10 < 8, 0, id) AS key", "xxhash64(id) AS value"
        )
        joined = (
            skew_safe_join(df, df.groupBy("key").count(), "key")
            .groupBy("key")
            .agg(F.max("value"), F.max("count"))
        )
        assert len(joined.collect()) == 20_001
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_scans_use_column_pruning_and_predicate_pushdown(spark, shop_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plan = (
            purchase_log.keyword_category(spark, shop_dir)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert "GreaterThan(quantity,0.0)" in plan and "country" not in plan


def test_approx_log_profile_is_close_to_exact_profile(spark, shop_dir):
    exact_sql = f"""SELECT count(*), count(DISTINCT user_id), count(DISTINCT product_id),
        count(DISTINCT (user_id, product_id)),
        quantile_disc(unit_price, [0.245, 0.255, 0.495, 0.505, 0.745, 0.755]) FROM ({CLEAN_TRANSACTIONS})"""
    ((*counts, bounds),) = run_sql(shop_dir, exact_sql)[1]
    profile = purchase_log.approx_log_profile(spark, shop_dir).first()
    assert profile.n_lines == counts[0] and profile[:4] == pytest.approx(
        counts, rel=0.03
    )
    assert profile.fill == profile.n_pairs / (profile.n_users * profile.n_products)
    assert all(
        low <= price <= high
        for price, low, high in zip(profile[5:], bounds[::2], bounds[1::2], strict=True)
    )


def test_materialize_uses_configured_checkpoint_dir(spark):
    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    checkpoint_path = (
        materialize(spark.range(3))
        ._jdf.queryExecution()
        .logical()
        .rdd()
        .getCheckpointFile()
        .get()
    )
    assert get_checkpoint_dir(spark) in checkpoint_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_large_k_in_one_group_does_not_affect_other_groups(spark):
    df = spark.range(4_000).selectExpr(
        "id", "id % 2 AS owner", "IF(id % 2 = 0, 1500, 2) AS k"
    )
    ranked = top_k_each(df, ["owner"], ["id"], 1_500).select("id", "rank").collect()
    assert sorted(ranked) == sorted(
        (id, id // 2 + 1) for id in [1, 3, *range(0, 3_000, 2)]
    )
