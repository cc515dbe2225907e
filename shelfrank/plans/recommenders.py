"""Jobs that fit a model on the rating history, then save it, generate recommendations or predict ratings.

Recommendations are generated for every user in ``shoppers``. Ratings are predicted for the user-product pairs in
``rating_feedback``.

* ``settings`` is JSON with ``ModelSettings`` fields, or the output directory of ``tune_models``.
* ``model_dir`` is an output directory of ``fit_model_store``. If set, fitting is skipped and no history is read.
* ``block_list`` names a (user_id, product_id) table in the data directory whose pairs are never recommended.
* If ``exclude_seen`` is false, products that a user has already rated may also be recommended.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.hashing import DEFAULT_SEED
from shelfrank.models import (
    ContentModel,
    ModelSettings,
    Recommender,
    StoredModels,
    content,
    fit_models,
)
from shelfrank.models.base import SingleModel, max_k_per_user
from shelfrank.models.factors import with_raw_scores
from shelfrank.operators import ranking
from shelfrank.operators.asks import AUDIT_SAMPLE_SIZE
from shelfrank.operators.explanations import with_reasons
from shelfrank.operators.features import with_feature_vectors
from shelfrank.operators.ratings import product_totals, rating_cells
from shelfrank.session import run_concurrently
from shelfrank.sources.store import TableStore
from shelfrank.sources.tables import read_block_list, read_table

_read_interactions = partial(read_table, name="interactions")
_products = partial(read_table, name="products")
_read_shoppers = partial(read_table, name="shoppers")
_read_feedback_pairs = partial(read_table, name="rating_feedback")


def popular_items(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top-n products by rater count, the cold-start fallback for rating-based models."""
    return ranking.popular_items(
        product_totals(rating_cells(_read_interactions(spark, data_dir))), n
    )


def content_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's profile as the rating-weighted mean feature vector of the products they rated."""
    catalog = with_feature_vectors(_products(spark, data_dir))
    return content.content_profiles(
        rating_cells(_read_interactions(spark, data_dir)), catalog
    )


def _load_or_fit_model(
    spark: SparkSession,
    data_dir: str,
    key: str,
    settings: str | None = None,
    model_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> Recommender:
    model_settings = ModelSettings.given(spark, settings, model_dir)
    if model_dir:
        return StoredModels(TableStore(spark, model_dir)).load([key])[key]
    products = _products(spark, data_dir) if key in ("cb", "hybrid") else None
    return fit_models(
        _read_interactions(spark, data_dir), products, [key], seed, model_settings
    )[key]


def _lists(
    spark: SparkSession,
    data_dir: str,
    model: SingleModel,
    k: int,
    block_list: str | None,
    exclude_seen: bool,
    save_in: TableStore | None = None,
) -> DataFrame:
    """Return top-k recommendations per shopper, saving the model concurrently if ``save_in`` is set."""
    blocked_pairs = read_block_list(spark, data_dir, block_list)
    jobs = {
        "lists": partial(
            model.recommend,
            _read_shoppers(spark, data_dir),
            k,
            exclude_seen,
            blocked_pairs,
        )
    }
    if save_in:
        jobs["model"] = partial(model.save, save_in)
    return run_concurrently(spark, jobs)["lists"]


def content_recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    settings: str | None = None,
    model_dir: str | None = None,
    block_list: str | None = None,
    exclude_seen: bool = True,
) -> DataFrame:
    """Write content-based recommendations, ranked by similarity between product features and the user profile."""
    recs = _lists(
        spark,
        data_dir,
        _load_or_fit_model(spark, data_dir, "cb", settings, model_dir),
        k,
        block_list,
        exclude_seen,
    )
    return TableStore(spark, output_dir).write("content_lists", recs)


def content_recommend_jaccard(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    block_list: str | None = None,
    exclude_seen: bool = True,
) -> DataFrame:
    """Recommend products by Jaccard similarity to the combined feature set of each shopper's rated products."""
    model = ContentModel.fit(
        _read_interactions(spark, data_dir), _products(spark, data_dir), "jaccard"
    )
    return _lists(spark, data_dir, model, k, block_list, exclude_seen)


def approx_content_recommend(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    recall: float = 0.97,
    seed: int = DEFAULT_SEED,
    audited: int = AUDIT_SAMPLE_SIZE,
    model_dir: str | None = None,
    block_list: str | None = None,
    exclude_seen: bool = True,
) -> DataFrame:
    """Return approximate content-based recommendations, scoring only a candidate subset of the catalog per shopper."""
    model = _load_or_fit_model(spark, data_dir, "cb", model_dir=model_dir).approximate(
        recall, seed, audited
    )
    return _lists(spark, data_dir, model, k, block_list, exclude_seen)


def content_predict(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict ratings from the similarity between product features and the user profile."""
    return _load_or_fit_model(spark, data_dir, "cb", model_dir=model_dir).predict(
        _read_feedback_pairs(spark, data_dir)
    )


def user_cf_recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    settings: str | None = None,
    model_dir: str | None = None,
    block_list: str | None = None,
    exclude_seen: bool = True,
) -> DataFrame:
    """Write user-based collaborative filtering (CF) recommendations, scored from similar users' ratings."""
    recs = _lists(
        spark,
        data_dir,
        _load_or_fit_model(spark, data_dir, "ucf", settings, model_dir),
        k,
        block_list,
        exclude_seen,
    )
    return TableStore(spark, output_dir).write("user_cf_lists", recs)


def explain_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    settings: str | None = None,
    model_dir: str | None = None,
    block_list: str | None = None,
) -> DataFrame:
    """Write user-based CF recommendations with explanations.

    Each row includes the number of similar users who rated the product and the most similar product the user liked.
    """
    model = _load_or_fit_model(spark, data_dir, "ucf", settings, model_dir)
    recs = _lists(spark, data_dir, model, k, block_list, exclude_seen=True)
    return TableStore(spark, output_dir).write(
        "explained_lists", with_reasons(recs, model.ratings, model.neighbors)
    )


def user_cf_predict(
    spark: SparkSession,
    data_dir: str,
    settings: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict ratings from the mean-centered ratings of the user's nearest neighbors."""
    return _load_or_fit_model(spark, data_dir, "ucf", settings, model_dir).predict(
        _read_feedback_pairs(spark, data_dir)
    )


def item_cf_recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    settings: str | None = None,
    model_dir: str | None = None,
    block_list: str | None = None,
    exclude_seen: bool = True,
) -> DataFrame:
    """Write item-based CF recommendations, scored from each shopper's own ratings of similar products."""
    recs = _lists(
        spark,
        data_dir,
        _load_or_fit_model(spark, data_dir, "icf", settings, model_dir),
        k,
        block_list,
        exclude_seen,
    )
    return TableStore(spark, output_dir).write("item_cf_lists", recs)


def item_cf_recommend_pruned(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    settings: str | None = None,
    model_dir: str | None = None,
    block_list: str | None = None,
    exclude_seen: bool = True,
) -> DataFrame:
    """Return item-based CF recommendations using only each product's nearest neighbors.

    Pruning keeps the cost linear in the number of ratings.
    """
    model = replace(
        _load_or_fit_model(spark, data_dir, "icf", settings, model_dir), pruned=True
    )
    return _lists(spark, data_dir, model, k, block_list, exclude_seen)


def item_cf_predict(
    spark: SparkSession,
    data_dir: str,
    settings: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict ratings from the user's own ratings of the product's nearest neighbors."""
    return _load_or_fit_model(spark, data_dir, "icf", settings, model_dir).predict(
        _read_feedback_pairs(spark, data_dir)
    )


def svd_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    settings: str | None = None,
) -> DataFrame:
    """Fit a truncated SVD of the rating matrix and save the user and product factors."""
    return _load_or_fit_model(spark, data_dir, "svd", settings, seed=seed).save(
        TableStore(spark, output_dir)
    )


def svd_recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    seed: int = DEFAULT_SEED,
    settings: str | None = None,
    model_dir: str | None = None,
    block_list: str | None = None,
    exclude_seen: bool = True,
) -> DataFrame:
    """Write top-k SVD recommendations per shopper, and save the model if newly fitted."""
    model = _load_or_fit_model(spark, data_dir, "svd", settings, model_dir, seed)
    store = TableStore(spark, output_dir)
    recs = _lists(
        spark,
        data_dir,
        model,
        k,
        block_list,
        exclude_seen,
        None if model_dir else store,
    )
    return store.write("svd_lists", recs)


def approx_svd_recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    recall: float = 0.97,
    seed: int = DEFAULT_SEED,
    audited: int = AUDIT_SAMPLE_SIZE,
    settings: str | None = None,
    model_dir: str | None = None,
    block_list: str | None = None,
    exclude_seen: bool = True,
) -> DataFrame:
    """Return approximate SVD recommendations by scoring only the top candidates, and save the model if newly fitted."""
    model = (
        _load_or_fit_model(spark, data_dir, "svd", settings, model_dir, seed)
        .approximate(recall, seed, audited)
        .unclipped()
    )
    store = None if model_dir else TableStore(spark, output_dir)
    return with_raw_scores(
        _lists(spark, data_dir, model, k, block_list, exclude_seen, store)
    )


def svd_predict(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    settings: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict ratings with the SVD model."""
    return _load_or_fit_model(
        spark, data_dir, "svd", settings, model_dir, seed
    ).predict(_read_feedback_pairs(spark, data_dir))


def svd_explained_variance(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    settings: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the rating matrix variance explained by the SVD model."""
    return _load_or_fit_model(
        spark, data_dir, "svd", settings, model_dir, seed
    ).explained_variance()


def nmf_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    settings: str | None = None,
) -> DataFrame:
    """Fit a non-negative matrix factorization (NMF) of the ratings and save the user and product factors."""
    return _load_or_fit_model(spark, data_dir, "nmf", settings, seed=seed).save(
        TableStore(spark, output_dir)
    )


def nmf_recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    seed: int = DEFAULT_SEED,
    settings: str | None = None,
    model_dir: str | None = None,
    block_list: str | None = None,
    exclude_seen: bool = True,
) -> DataFrame:
    """Write top-k NMF recommendations per shopper, and save the model if newly fitted."""
    model = _load_or_fit_model(spark, data_dir, "nmf", settings, model_dir, seed)
    store = TableStore(spark, output_dir)
    recs = _lists(
        spark,
        data_dir,
        model,
        k,
        block_list,
        exclude_seen,
        None if model_dir else store,
    )
    return store.write("nmf_lists", recs)


def nmf_predict(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    settings: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict ratings with the NMF model."""
    return _load_or_fit_model(
        spark, data_dir, "nmf", settings, model_dir, seed
    ).predict(_read_feedback_pairs(spark, data_dir))


def nmf_reconstruction_error(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    settings: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the NMF model's reconstruction error over the full rating matrix."""
    return _load_or_fit_model(
        spark, data_dir, "nmf", settings, model_dir, seed
    ).reconstruction_error()


def ncf_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    settings: str | None = None,
) -> DataFrame:
    """Train the neural collaborative filtering (NCF) model and save its embeddings and layers."""
    return _load_or_fit_model(spark, data_dir, "ncf", settings, seed=seed).save(
        TableStore(spark, output_dir)
    )


def ncf_recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    seed: int = DEFAULT_SEED,
    settings: str | None = None,
    model_dir: str | None = None,
    block_list: str | None = None,
    exclude_seen: bool = True,
) -> DataFrame:
    """Write top-k NCF recommendations per shopper, and save the model if newly fitted."""
    model = _load_or_fit_model(spark, data_dir, "ncf", settings, model_dir, seed)
    store = TableStore(spark, output_dir)
    recs = _lists(
        spark,
        data_dir,
        model,
        k,
        block_list,
        exclude_seen,
        None if model_dir else store,
    )
    return store.write("ncf_lists", recs)


def approx_ncf_recommend(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    recall: float = 0.97,
    seed: int = DEFAULT_SEED,
    audited: int = AUDIT_SAMPLE_SIZE,
    settings: str | None = None,
    model_dir: str | None = None,
    block_list: str | None = None,
    exclude_seen: bool = True,
) -> DataFrame:
    """Return approximate NCF recommendations, scoring only enough top candidates to reach the target recall."""
    model = _load_or_fit_model(
        spark, data_dir, "ncf", settings, model_dir, seed
    ).approximate(recall, seed, audited)
    return _lists(spark, data_dir, model, k, block_list, exclude_seen)


def ncf_predict(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    settings: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict ratings with the NCF model."""
    return _load_or_fit_model(
        spark, data_dir, "ncf", settings, model_dir, seed
    ).predict(_read_feedback_pairs(spark, data_dir))


def ncf_loss_history(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    settings: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the NCF model's training loss per epoch."""
    return _load_or_fit_model(
        spark, data_dir, "ncf", settings, model_dir, seed
    ).loss_history()


def hybrid_recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    seed: int = DEFAULT_SEED,
    settings: str | None = None,
    model_dir: str | None = None,
    block_list: str | None = None,
    exclude_seen: bool = True,
) -> DataFrame:
    """Write the recommendations of each ensemble member (content-based, SVD, NCF) and the blended result."""
    store = TableStore(spark, output_dir)
    user_requests = max_k_per_user(_read_shoppers(spark, data_dir), k)
    blocked_pairs = read_block_list(spark, data_dir, block_list)
    model = _load_or_fit_model(spark, data_dir, "hybrid", settings, model_dir, seed)
    member_recs = store.write(
        "hybrid_member_lists",
        model.member_lists(user_requests, exclude_seen, blocked_pairs),
    )
    return store.write(
        "hybrid_lists", model.blend(user_requests, member_recs).drop("k")
    )


def hybrid_predict(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    settings: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the content-based, SVD and NCF rating predictions along with their weighted mean."""
    return _load_or_fit_model(
        spark, data_dir, "hybrid", settings, model_dir, seed
    ).predict(_read_feedback_pairs(spark, data_dir))
