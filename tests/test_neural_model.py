import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit, var_pop, xxhash64

from shelfrank import NeuralCF, TableStore, read_table
from shelfrank.kernels import network, network_blocks
from shelfrank.kernels.arrays import lists_to_matrix, matrix_to_lists
from shelfrank.kernels.network_search import network_scorer
from shelfrank.operators.network_search import LeaderIndex
from shelfrank.operators.ratings import PAIR_KEYS, valid_ratings
from shelfrank.operators.relational import small_table
from shelfrank.operators.strata import cheapest_grid
from shelfrank.operators.tile_search import TileSearch
from shelfrank.sources.buckets import SHARED_BUCKET, bucket_of, collect_bucket_ids
from shelfrank.sources.store import BUCKET_COLUMN
from tests import support
from tests.support import (
    assert_approximate_top_k,
    assert_same_rows,
    get_top_k_unseen,
    load_dense_ratings,
    predict_ratings_from_weights,
    record_cell_visits,
    record_rows_read,
    collect_sorted_rows,
)


def test_gradients_match_finite_differences():
    settings = network.NetworkSettings(n_factors=3, hidden=(5, 4))
    rng = np.random.default_rng(0)
    params = network.init_layers(settings, 4.0)[0]
    targets = rng.random(6)
    users, products = rng.normal(size=(2, 6, 6))
    masks = [(rng.random((6, units)) < 0.8) / 0.8 for units in settings.hidden]

    def compute_loss():
        return np.mean(
            (
                network.forward(settings.layers(params), users, products, masks)[0]
                - targets
            )
            ** 2
        )

    _, layer_grads, embed_grads = network.compute_gradients(
        settings.layers(params), users, products, targets, masks
    )
    for values, gradient in (
        (params, layer_grads),
        (users, embed_grads["user"]),
        (products, embed_grads["product"]),
    ):
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-7


@pytest.mark.parametrize("spread", [0.0, 0.01, 0.3, 5.0])
def test_pruning_bound_never_underestimates_network_score(spread):
    settings = network.NetworkSettings(n_factors=4, hidden=(9, 7, 5))
    rng = np.random.default_rng(1)
    layers = settings.layers(3 * network.init_layers(settings, 4.0)[0])
    users = rng.normal(size=(20, 8))
    products = spread * rng.normal(size=(300, 8))
    scoring = network_scorer(
        layers,
        *(pa.table({"vector": vectors.tolist()}) for vectors in (users, products)),
        None,
    )
    rows, columns = np.divmod(np.arange(20 * 300), 300)
    expected = network.to_rating(
        network.forward(layers, users[rows], products[scoring.order[columns]])[0]
    )
    np.testing.assert_allclose(scoring.refine(rows, columns), expected, atol=1e-12)
    assert np.all(scoring.block(np.arange(20)).ravel() >= expected - 1e-12)


def make_vector_table(key: str, vectors: np.ndarray, **columns) -> pa.Table:
    return pa.table(
        {key: np.arange(len(vectors)), "vector": matrix_to_lists(vectors), **columns}
    )


def predict_all_ratings(layers, users: np.ndarray, products: np.ndarray) -> np.ndarray:
    outputs = [
        network.forward(layers, np.tile(user, (len(products), 1)), products)[0]
        for user in users
    ]
    return network.to_rating(np.array(outputs))


@pytest.mark.parametrize("spread", [0.0, 0.01, 0.3, 5.0])
def test_user_block_pruning_preserves_top_k(spread):
    settings = network.NetworkSettings(n_factors=4, hidden=(9, 7, 5))
    rng = np.random.default_rng(2)
    layers = settings.layers(3 * network.init_layers(settings, 4.0)[0])
    users = rng.normal(size=(120, 1)) * rng.normal(size=8) + 0.05 * rng.normal(
        size=(120, 8)
    )
    products = spread * rng.normal(size=(2_300, 8)) * rng.random((2_300, 1))
    scores = predict_all_ratings(layers, users, products)
    k = rng.choice([1, 3, 10, 10, 400], 120)
    seen = rng.random(scores.shape) < rng.choice([0, 0.01, 0.9, 1], (120, 1))
    cutoffs = np.where(np.arange(120) % 3, -np.inf, scores.round(9).max(axis=1))
    queries = make_vector_table(
        "query_id", users, k=k, floor=pa.array(cutoffs, mask=np.isinf(cutoffs))
    )
    excluded = pa.table(list(np.nonzero(seen)), ["query_id", "target_id"])
    (actual,) = network_blocks.rank_network_tile(
        layers, queries, make_vector_table("target_id", products), excluded
    )
    rows = zip(
        *pa.table(actual)
        .select(["query_id", "rank", "target_id", "score"])
        .to_pydict()
        .values()
    )
    top_k = get_top_k_unseen(range(120), range(2_300), scores, seen, 400)
    assert_same_rows(
        list(rows),
        [row for row in top_k if row[1] <= k[row[0]] and row[3] >= cutoffs[row[0]]],
    )

    cells = pa.Table.from_pylist(
        [
            network_blocks.cell_shape(layers, vectors)
            for vectors in np.split(products, 23)
        ]
    )
    upper_bounds = network_blocks.cell_ceilings(layers, queries, cells, None).block(
        np.arange(120)
    )
    assert np.all(upper_bounds >= scores.reshape(120, 23, 100).max(axis=2))


@pytest.fixture(scope="module")
def trained(spark, shop_dir):
    return NeuralCF.fit(read_table(spark, shop_dir, "interactions"))


@pytest.fixture(scope="module")
def stored(spark, shop_dir, trained):
    """Return the reloaded model, its IDs and ratings, and predictions computed from the saved weights alone."""
    store = TableStore(spark)
    users, products, matrix = load_dense_ratings(shop_dir)
    scores = predict_ratings_from_weights(trained.save(store), users, products)
    return NeuralCF.load(store, trained.ratings), users, products, matrix, scores


def test_each_epoch_covers_all_rows_and_loss_decreases(trained):
    epochs, n_rows, losses = zip(*trained.loss_history().collect())
    assert epochs == tuple(range(1, 11))
    assert set(n_rows) == {trained.ratings.rows.count()}
    assert 0 < losses[-1] < 0.75 * losses[0]


def test_recommendations_match_top_k_unseen_from_saved_weights(stored, scalable_plans):
    model, users, products, matrix, scores = stored
    recs = model.recommend(model.known_users).drop("personalized")
    assert_same_rows(recs, get_top_k_unseen(users, products, scores, matrix > 0))


def test_predictions_match_saved_weights(spark, shop_dir, stored):
    model, users, products, _, scores = stored
    pairs = read_table(spark, shop_dir, "rating_feedback").select(*PAIR_KEYS)
    expected = [
        (
            (
                user,
                product,
                float(scores[users.index(user), products.index(product)]),
                True,
            )
            if user in users and product in products
            else (user, product, 3.0, False)
        )
        for user, product in pairs.distinct().collect()
    ]
    assert_same_rows(model.predict(pairs), expected)


def test_training_is_deterministic_with_split_histories_and_repartitioning(
    spark, odd_dir, store, tiny_tasks
):
    df = read_table(spark, odd_dir, "interactions")
    first, second = (
        NeuralCF.fit(table, epochs=2, shard_rows=200)
        for table in (df, df.repartition(3, "rating"))
    )
    assert first.losses[0][1] == valid_ratings(df).count()
    assert collect_sorted_rows(first.save(store)) == collect_sorted_rows(
        second.save(store)
    )
    assert (
        NeuralCF.fit(first.ratings, epochs=1, shard_rows=200, seed=1).losses[0]
        != first.losses[0]
    )


def compute_mse_and_variance(model, ratings_df):
    predictions = ratings_df.join(model.predict(ratings_df).filter("known"), PAIR_KEYS)
    return predictions.agg(
        avg((col("prediction") - col("rating")) ** 2), var_pop("rating")
    ).first()


@pytest.mark.parametrize(("n_others", "other"), [(12, 4.0), (3, 4.0), (12, 4.9)])
def test_outperforms_mean_baseline_on_near_constant_ratings(spark, n_others, other):
    indices = (
        np.random.default_rng(n_others)
        .choice(600 * 700, 12_000, replace=False)
        .tolist()
    )
    ratings = [
        (*divmod(flat_index, 700), other if i < n_others else 5.0)
        for i, flat_index in enumerate(indices)
    ]
    ratings_df = small_table(
        spark, ratings, "user_id long, product_id long, rating double"
    )
    mse, variance = compute_mse_and_variance(NeuralCF.fit(ratings_df), ratings_df)
    assert mse < variance


@pytest.fixture(scope="module")
def trained_on_full_shards(spark, sample_tables):
    return NeuralCF.fit(read_table(spark, f"{sample_tables}/sf0.1", "interactions"))


def record_grid_pairs(monkeypatch) -> list[int]:
    """Record the number of user-product pairs in each all-pairs search."""
    pair_counts = []
    original_on_grid = TileSearch._on_grid

    def spy_on_grid(search, stripe_size):
        pair_counts.append(search.asks.n_queries * search.n_targets)
        return original_on_grid(search, stripe_size)

    monkeypatch.setattr(TileSearch, "_on_grid", spy_on_grid)
    return pair_counts


def test_approximate_search_has_high_recall_and_scores_fewer_pairs(stored, monkeypatch):
    model, users, products, matrix, scores = stored
    exact_scores = {
        (users[u], products[p]): scores[u, p] for u, p in zip(*np.nonzero(matrix == 0))
    }
    model = model.with_index(model.index_tables().get)
    monkeypatch.setattr(
        LeaderIndex, "encode", lambda *_: pytest.fail("built the index again")
    )
    pair_counts = record_grid_pairs(monkeypatch)
    actual = (
        model.approximate().recommend(model.known_users).drop("personalized").collect()
    )
    assert len(actual) == 10 * len(users)
    assert_approximate_top_k(
        actual,
        get_top_k_unseen(users, products, scores, matrix > 0),
        exact_scores,
        0.93,
    )
    assert 0 < sum(pair_counts) / matrix.size < 0.4


def test_approximate_search_is_exact_when_top_candidates_are_blocked(
    stored, scalable_plans
):
    model, users, products, matrix, scores = stored
    ann_model = model.approximate(recall=0.9)
    blocked = ann_model.index.products.filter(
        f"position < {len(products) - 30}"
    ).select(lit(users[0]), "target_id")
    actual = (
        ann_model.recommend(model.known_users, blocked=blocked.toDF(*PAIR_KEYS))
        .drop("personalized")
        .collect()
    )
    excluded = (matrix[:1] > 0) | np.isin(
        products, [row.target_id for row in blocked.collect()]
    )
    assert len(actual) == 10 * len(users)
    assert_same_rows(
        [row for row in actual if row.user_id == users[0]],
        get_top_k_unseen(users, products, scores, excluded),
    )


def test_small_user_batch_gets_exact_top_k_from_partial_index_scan(
    spark, stored, store, monkeypatch, scalable_plans
):
    model, users, products, matrix, scores = stored

    def make_index_reader(cells):
        if cells is None:
            return tables.get
        return lambda name: tables[name].filter(
            col(BUCKET_COLUMN).isin(SHARED_BUCKET, *collect_bucket_ids(cells, 16))
        )

    with support.settings(spark, {"spark.shelfrank.tile_targets": 90}):
        tables = model.index_tables()
        tables["neural_index"] = store.write(
            "neural_index", tables["neural_index"].select("*", bucket_of("cell", 16))
        )
        query_users = small_table(spark, zip(users[:3]), "user_id string")
        rows_read = record_rows_read(monkeypatch)
        actual = (
            model.reaching(query_users, make_index_reader)
            .recommend(query_users)
            .drop("personalized")
            .collect()
        )
    assert_same_rows(actual, get_top_k_unseen(users[:3], products, scores, matrix > 0))
    assert 0 < rows_read["neural_index"] <= len(products) / 2


def test_empty_ratings_produce_empty_index_and_recommendations(spark, empty_dir):
    model = NeuralCF.fit(read_table(spark, empty_dir, "interactions"))
    assert all(table.isEmpty() for table in model.index_tables().values())
    assert (
        model.approximate()
        .recommend(small_table(spark, [("U1",)], "user_id string"))
        .isEmpty()
    )


def test_scored_pair_fraction_decreases_as_catalog_grows(
    trained_on_full_shards, monkeypatch
):
    model = trained_on_full_shards
    pair_counts = []
    get_candidates = network_blocks._Tier.contenders
    users = lists_to_matrix(model.user_factors.orderBy("user_id").toArrow()["factors"])[
        :2_000
    ]
    products = lists_to_matrix(
        model.product_factors.orderBy(xxhash64("product_id")).toArrow()["factors"]
    )

    def spy_get_candidates(*args):
        candidates = get_candidates(*args)
        pair_counts[-1] += candidates[1].size
        return candidates

    monkeypatch.setattr(network_blocks._Tier, "contenders", spy_get_candidates)
    queries = make_vector_table("query_id", users, k=np.full(len(users), 10))
    sizes = np.array([400, 1_600, 6_400])
    for size in sizes:
        pair_counts.append(0)
        list(
            network_blocks.rank_network_tile(
                model.layers, queries, make_vector_table("target_id", products[:size])
            )
        )
    fractions = pair_counts / (sizes * len(users))
    assert np.all(fractions[1:] < 0.8 * fractions[:-1]) and fractions[-1] < 0.35


def test_top_k_is_exact_when_searching_only_top_candidates_and_unpruned_cells(
    spark, trained_on_full_shards, monkeypatch, scalable_plans
):
    model = trained_on_full_shards
    cell_visits = record_cell_visits(monkeypatch)
    with support.settings(
        spark,
        {"spark.shelfrank.unpruned_pairs": 1, "spark.shelfrank.tile_targets": 700},
    ):
        recs = (
            model.recommend(model.known_users)
            .filter("xxhash64(user_id) % 40 = 0")
            .drop("personalized")
        )
    factor_dfs = (
        model.user_factors.filter("xxhash64(user_id) % 40 = 0"),
        model.product_factors,
    )
    (users, user_vecs), (products, product_vecs) = (
        zip(*sorted(df.collect())) for df in factor_dfs
    )
    rated = set(
        model.ratings.cells.filter(col("user_id").isin(*users))
        .select(*PAIR_KEYS)
        .collect()
    )
    seen = np.array(
        [[(user, product) in rated for product in products] for user in users]
    )
    assert_same_rows(
        recs,
        get_top_k_unseen(
            users,
            products,
            predict_all_ratings(model.layers, user_vecs, np.array(product_vecs)),
            seen,
        ),
    )
    assert (
        0 < cell_visits[0].count() / (model.ratings.shape.n_users * len(products)) < 0.5
    )
