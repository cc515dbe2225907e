"""Jobs that compare models on a held-out split, up to the whole study from profiling to reports.

``settings`` and ``exclude_seen`` mean the same as in ``plans.recommenders``. With ``n_samples``, a report covers only
that many users, drawn at random by the seed.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit

from shelfrank.functions.hashing import DEFAULT_SEED
from shelfrank.models import MODELS, ModelSettings, StoredModels, fit_models
from shelfrank.models.lineup import predict_all, recommend_all, recommend_each
from shelfrank.operators import bias, evaluation, tuning
from shelfrank.operators.feedback import distinct_events
from shelfrank.operators.ratings import PAIR_KEYS
from shelfrank.operators.relational import small_table, union_tables, union_with_label
from shelfrank.operators.sampling import (
    TEST,
    TRAIN,
    sample_entities,
    split_sides,
    stratified_split,
)
from shelfrank.operators.transactions import dataset_from_transactions
from shelfrank.plans import preparation, profiling, similarity
from shelfrank.session import (
    TaskSizes,
    lasting_tables,
    materialize,
    run_concurrently,
    scratch_tables,
)
from shelfrank.sources.store import TableStore
from shelfrank.sources.tables import read_table, read_tables

LIST_LENGTH = 10

# The jobs that describe the data in a full study. Each result is stored under its job's name.
PROFILING_REPORTS = (
    profiling.dataset_summary,
    profiling.matrix_sparsity,
    profiling.category_counts,
    profiling.price_distribution,
    profiling.popularity_histogram,
    profiling.user_activity_histogram,
    profiling.rating_histogram,
    profiling.most_rated_products,
    profiling.rating_by_category_tier,
    preparation.item_features,
    similarity.similar_items,
)


class ModelComparison:
    """Models fitted once on the train side of one stored split.

    Reports are computed from stored lists and predictions, so every figure can be traced. With ``resume``,
    tables that an earlier run finished are kept, and models are fitted only if one is missing. With ``n_samples``,
    only that many randomly drawn users get lists.
    """

    def __init__(
        self,
        store: TableStore,
        interactions: DataFrame,
        products: DataFrame,
        keys: Sequence[str] = tuple(MODELS),
        seed: int = DEFAULT_SEED,
        resume: bool = False,
        settings: ModelSettings = ModelSettings(),
        k: int = LIST_LENGTH,
        n_samples: int | None = None,
        exclude_seen: bool = True,
    ):
        self._settings = settings
        self._k = k
        self._n_samples = n_samples
        self._exclude_seen = exclude_seen
        self._store = store
        self._products = products
        self._keys = keys
        self._seed = seed
        self._resume = resume
        with scratch_tables():
            self.split = self._stored(
                "stratified_split", partial(stratified_split, interactions, seed=seed)
            )
        sides = split_sides(self.split)
        self._train = sides[TRAIN]
        self._test = sides[TEST]
        self._entrants = small_table(
            store.spark, [(MODELS[key].name,) for key in keys], "model string"
        )

    def _stored(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return (
            self._store.once(name, build)
            if self._resume
            else self._store.write(name, build())
        )

    def _finished(self, kind: str) -> bool:
        return self._resume and all(
            self._store.versions(f"{kind}_{key}") for key in self._keys
        )

    @cached_property
    def _judged_rows(self) -> DataFrame:
        return evaluation.select_evaluation_rows(
            self._test, self._n_samples, self._seed
        )

    @cached_property
    def _train_users(self) -> DataFrame:
        if self._n_samples is None:
            return self._train
        return sample_entities(
            self._train, "user_id", self._n_samples, self._seed
        ).selectExpr("id AS user_id")

    @scratch_tables()
    def run_models(self, all_users: bool, predict: bool) -> dict[str, DataFrame]:
        """Store and return every model's ``lists``, for all users or the evaluated ones, and its ``predictions``.

        The models are freed once those are stored.
        """
        with lasting_tables():
            judged = self._judged_rows if predict or not all_users else None
            users = self._train_users if all_users else judged
        tasks = {
            "lists": partial(
                recommend_all, users=users, k=self._k, exclude_seen=self._exclude_seen
            )
        }
        if predict:
            tasks["predictions"] = partial(predict_all, pairs=judged)
        missing = [kind for kind in tasks if not self._finished(kind)]
        models = (
            fit_models(
                self._train, self._products, self._keys, self._seed, self._settings
            )
            if missing
            else {}
        )

        @scratch_tables()
        def stored(kind: str) -> DataFrame:
            fresh = tasks[kind](models) if kind in missing else {}
            if "hybrid" in fresh:
                # Writing the blend directly would leave its shuffle files behind.
                fresh["hybrid"] = materialize(fresh["hybrid"])
            writes = {
                MODELS[key].name: partial(
                    self._stored, f"{kind}_{key}", partial(fresh.get, key)
                )
                for key in self._keys
            }
            return union_with_label(
                run_concurrently(self._store.spark, writes), "model"
            )

        in_turn = any(model.fills_cluster for model in models.values())
        return run_concurrently(
            self._store.spark, {kind: partial(stored, kind) for kind in tasks}, in_turn
        )

    def leaderboard(self, lists: DataFrame, predictions: DataFrame) -> DataFrame:
        """Accuracy on the test side."""
        return evaluation.leaderboard(
            self._entrants, lists, predictions, self._judged_rows, self._k
        )

    def bias_report(self, lists: DataFrame) -> DataFrame:
        """Coverage, novelty and diversity of lists that were made for all users."""
        return bias.bias_report(
            self._entrants, lists, self._train_users, self._train, self._products
        )


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    settings: str | None = None,
    k: int = LIST_LENGTH,
    n_samples: int | None = None,
    exclude_seen: bool = True,
) -> DataFrame:
    """Split the ratings, fit all seven models, score them on the held-out side and save the leaderboard."""
    store = TableStore(spark, output_dir)
    chosen = ModelSettings.given(spark, settings)
    options = {
        "seed": seed,
        "settings": chosen,
        "k": k,
        "n_samples": n_samples,
        "exclude_seen": exclude_seen,
    }
    comparison = ModelComparison(
        store, *read_tables(spark, data_dir, "interactions", "products"), **options
    )
    outputs = comparison.run_models(all_users=False, predict=True)
    return store.write_report("model_leaderboard", comparison.leaderboard(**outputs))


def bias_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    settings: str | None = None,
    k: int = LIST_LENGTH,
    n_samples: int | None = None,
    exclude_seen: bool = True,
) -> DataFrame:
    """Compare all seven models on catalog coverage, novelty and diversity, and save the report."""
    store = TableStore(spark, output_dir)
    chosen = ModelSettings.given(spark, settings)
    options = {
        "seed": seed,
        "settings": chosen,
        "k": k,
        "n_samples": n_samples,
        "exclude_seen": exclude_seen,
    }
    comparison = ModelComparison(
        store, *read_tables(spark, data_dir, "interactions", "products"), **options
    )
    outputs = comparison.run_models(all_users=True, predict=False)
    return store.write_report("bias_report", comparison.bias_report(**outputs))


def log_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """From the raw purchase log, save how well the content and neighbourhood models predict held-out purchases."""
    store = TableStore(spark, output_dir)
    dataset = dataset_from_transactions(read_table(spark, data_dir, "invoice_lines"))
    comparison = ModelComparison(
        store, dataset.interactions, dataset.products, ["cb", "ucf", "icf"], seed
    )
    outputs = comparison.run_models(all_users=False, predict=True)
    return store.write_report("log_leaderboard", comparison.leaderboard(**outputs))


def tune_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    grid: str | None = None,
) -> DataFrame:
    """Try each model's settings on one held-out split, and save the report and the best settings.

    ``grid`` is JSON that lists the values to try per setting, such as {"svd_rank": [10, 50]}. The output folder can
    then be given to other jobs as their ``settings``.
    """
    trials = tuning.trials_of(json.loads(grid) if grid else tuning.STANDARD_GRID)
    interactions, products = read_tables(spark, data_dir, "interactions", "products")
    store = TableStore(spark, output_dir)
    sides = split_sides(
        store.write("stratified_split", stratified_split(interactions, seed=seed))
    )
    models = tuning.fit_trials(trials, sides[TRAIN], products, seed)
    judged = evaluation.select_evaluation_rows(sides[TEST])
    jobs = {
        "trial_lists": partial(recommend_all, models, judged, LIST_LENGTH),
        "trial_predictions": partial(predict_all, models, judged),
    }
    outputs = {
        name: union_with_label(tables, "trial")
        for name, tables in run_concurrently(spark, jobs).items()
    }
    entrants = small_table(spark, zip(models), "trial string")
    board = evaluation.leaderboard(
        entrants, *store.write_all(outputs).values(), judged, LIST_LENGTH
    )
    report = store.write_report(
        "tuning_report", tuning.with_winners(board, trials, LIST_LENGTH)
    )
    tuning.best_settings(report, trials).save(store)
    return report


def tuned_model_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    settings: str | None = None,
    lengths: str = "5,10,20",
    n_samples: int | None = None,
    exclude_seen: bool = True,
) -> DataFrame:
    """Refit all models with their best settings, and report their accuracy and bias on the later feedback.

    Without ``settings`` the models are tuned first, on the history alone. There is a row for each model and list
    length, and the content model is always reported with the rated products among its candidates too. The output
    folder holds the lists and predictions that were scored, and serves other jobs as their ``model_dir``.
    """
    ks = sorted({int(length) for length in lengths.split(",")})
    if ks[0] < 1:
        raise ValueError(f"List lengths must be positive, not {lengths}.")
    interactions, products, events = read_tables(
        spark, data_dir, "interactions", "products", "rating_feedback"
    )
    store = TableStore(spark, output_dir)
    if not settings:
        tune_models(spark, data_dir, store.root, seed)
    chosen = ModelSettings.given(spark, settings or store.root)
    stored = StoredModels.fit(store, interactions, products, chosen, seed).load()
    models = {model.name: model for model in stored.values()}
    variants = {False: {stored["cb"].name: stored["cb"]}} | {exclude_seen: models}
    test = evaluation.select_evaluation_rows(distinct_events(events), n_samples, seed)
    asks = test.select("user_id").distinct().withColumn("k", explode(lit(ks)))

    def lists_of(unseen_only: bool) -> DataFrame:
        own = recommend_each(
            variants[unseen_only], dict.fromkeys(models, asks), exclude_seen=unseen_only
        )
        return union_with_label(own, "model").withColumn(
            "exclude_seen", lit(unseen_only)
        )

    jobs = {unseen_only: partial(lists_of, unseen_only) for unseen_only in variants}
    *lists, predicted = run_concurrently(
        spark, jobs | {"predictions": partial(predict_all, models, test)}
    ).values()
    predictions = union_with_label(predicted, "model").select(
        "model", *PAIR_KEYS, "prediction"
    )
    lists, predictions = store.write_all(
        {"tuned_lists": union_tables(lists), "tuned_predictions": predictions}
    ).values()

    labels = dict(
        tuning.Trial(setting, chosen).label for setting in tuning.STANDARD_GRID
    )
    rows = [
        (name, k, unseen_only, labels[name])
        for unseen_only, own in variants.items()
        for name in own
        for k in ks
    ]
    described = small_table(
        spark, rows, "model string, k int, exclude_seen boolean, setting string"
    )
    entrants = described.drop("setting")
    quality = evaluation.ranking_metric_names("k")
    per_length = (
        evaluation.mean_ranking_metrics(
            entrants.filter(f"k = {k}"), lists.filter(f"k = {k}"), test, k
        )
        for k in ks
    )
    report = (
        union_tables(
            figures.toDF(*entrants.columns, *quality, "n_users").drop("n_users")
            for figures in per_length
        )
        .join(
            bias.bias_report(entrants, lists, test, interactions, products),
            entrants.columns,
        )
        .join(
            evaluation.rating_errors(
                entrants.select("model").distinct(), predictions, test
            ),
            "model",
        )
        .join(described, entrants.columns)
    )
    figures = [
        *quality,
        *evaluation.ERROR_METRICS,
        "coverage",
        "novelty",
        "diversity",
        "n_users",
    ]
    return store.write_report(
        "tuned_model_report", report.select(*described.columns, *figures)
    )


def full_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Profile the data, build features, split, fit the seven models and report on them; return what was stored.

    Started again on the same folder, the run keeps every finished table and redoes the rest. Steps that each fill the
    cluster take turns, and none leaves its working tables to the next.
    """
    products, _, interactions = inputs = read_tables(
        spark, data_dir, "products", "shoppers", "interactions"
    )
    store = TableStore(spark, output_dir)
    store.claim(inputs, job="full_study_run", seed=seed)
    in_turn = (
        interactions.count()
        > TaskSizes.of(spark).shard_ratings * spark.sparkContext.defaultParallelism
    )

    @scratch_tables()
    def stored_once(
        once: Callable[..., DataFrame], name: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        # A write would leave its shuffle files behind.
        return once(name, lambda: materialize(build()))

    def compare() -> dict[str, DataFrame]:
        comparison = ModelComparison(
            store, interactions, products, seed=seed, resume=True
        )
        outputs = comparison.run_models(all_users=True, predict=True)
        reports = {
            "model_leaderboard": partial(comparison.leaderboard, **outputs),
            "bias_report": partial(comparison.bias_report, outputs["lists"]),
        }
        jobs = {
            name: partial(stored_once, store.report_once, name, report)
            for name, report in reports.items()
        }
        return {"stratified_split": comparison.split} | run_concurrently(
            spark, jobs, in_turn
        )

    def describe() -> dict[str, DataFrame]:
        builds = {
            job.__name__: partial(job, spark, data_dir) for job in PROFILING_REPORTS
        }
        return run_concurrently(
            spark,
            {
                name: partial(stored_once, store.once, name, job)
                for name, job in builds.items()
            },
        )

    descriptions, comparisons = run_concurrently(
        spark, {"describe": describe, "compare": compare}, in_turn
    ).values()
    sizes = {
        name: table.agg(count("*").alias("n_rows"))
        for name, table in (descriptions | comparisons).items()
    }
    return union_with_label(sizes, "artifact")
