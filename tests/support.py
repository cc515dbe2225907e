"""Helpers for writing input tables and comparing results."""

import re
from collections import Counter
from contextlib import contextmanager
from itertools import groupby
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from shelfrank import TableStore
from shelfrank.operators.tile_search import TileSearch
from shelfrank.sources.tables import SCHEMAS

TABLE_SCHEMAS = SCHEMAS | {
    "shoppers": "user_id string, age int, gender string, pref_garden double, pref_pets double, pref_tools double",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Task size limits low enough that a few hundred rows exercise tiles, stripes, cells, posting list heads
# and split user histories.
SMALL_TASK_CONFIG = {
    "tile_queries": 30,
    "tile_targets": 9,
    "tile_entries": 300,
    "tile_steps": 200,
    "unpruned_pairs": 200,
    "unpruned_steps": 200,
    "query_steps": 300,
    "hot_key": 24,
    "head": 12,
    "long_row": 12,
    "window_rows": 12,
    "shard_ratings": 200,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}

_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "hugeint": "bigint",
    "timestamp": "timestamp_ntz",
}


def write_tables(data_dir: Path, **tables) -> str:
    """Write every input table from tuples. Short tuples are padded with nulls, and missing tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(", "))
            ]
        )
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its (name, Spark type) columns and its rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        dtypes = (str(dtype).lower() for dtype in result.types)
        return [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(result.columns, dtypes)
        ], result.fetchall()


def collect_sorted_rows(table) -> list[tuple]:
    """Return the rows as tuples, sorted so that floating-point noise does not affect the order."""
    rows = [
        tuple(row)
        for row in (table.collect() if isinstance(table, DataFrame) else table)
    ]

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            repr(round(value, 6) + 0.0) for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 2e-9) -> None:
    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-12, abs=tolerance, nan_ok=True)
            if isinstance(value, float)
            else value
        )

    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert list(actual_row) == list(map(approx_if_float, expected_row))
    assert len(actual) == len(expected)


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert_same_rows(actual, expected_rows)
    assert actual.dtypes == expected_dtypes


def load_dense_ratings(data_dir: str) -> tuple[list[str], list[str], np.ndarray]:
    """Return the sorted user ids, the sorted product ids and the zero-filled rating matrix."""
    sql = "SELECT user_id, product_id, avg(rating) FROM interactions WHERE isfinite(rating) AND rating > 0 GROUP BY ALL"
    _, rows = run_sql(data_dir, sql)
    users, products = (
        {id: idx for idx, id in enumerate(sorted({row[axis] for row in rows}))}
        for axis in (0, 1)
    )
    matrix = np.zeros((len(users), len(products)))
    for user, product, rating in rows:
        matrix[users[user], products[product]] = rating
    return list(users), list(products), matrix


def to_factor_matrices(
    table: DataFrame, users, products
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a stored factor table to user and product matrices, with rows in the given id order."""
    rows = {(entity, id): factors for entity, id, factors in table.collect()}
    assert len(rows) == len(users) + len(products)
    return np.array([rows["user", id] for id in users]), np.array(
        [rows["product", id] for id in products]
    )


def predict_ratings_from_weights(table: DataFrame, users, products) -> np.ndarray:
    """Predict the rating for every user-product pair using only a stored table of network weights."""
    weights = {(tensor, key): values for tensor, key, values in table.collect()}
    assert len(weights) == 2 * (len(users) + len(products)) + 64 + 32 + 16 + 1

    def get_tensor(name, keys):
        return np.array([weights[name, str(key)] for key in keys])

    layers = [
        get_tensor(f"layer{number}", range(units))
        for number, units in enumerate((64, 32, 16), start=1)
    ]
    product_gmf = get_tensor("product_gmf", products)
    product_mlp = get_tensor("product_mlp", products)
    head, ratings = get_tensor("head", [0])[0], []
    for user in users:
        hidden = np.hstack(
            [np.tile(weights["user_mlp", user], (len(products), 1)), product_mlp]
        )
        for layer in layers:
            hidden = np.maximum(hidden @ layer[:, :-1].T + layer[:, -1], 0)
        ratings.append(
            1
            + 4
            * (
                np.hstack([product_gmf * weights["user_gmf", user], hidden]) @ head[:-1]
                + head[-1]
            )
        )
    return np.array(ratings)


def get_top_k_unseen(
    users, products, scores: np.ndarray, seen: np.ndarray, k: int = 10
) -> list[tuple]:
    """Return each user's top-k unseen products as (user_id, rank, product_id, score), using a full sort."""
    top_k_rows = []
    for user, row, seen_mask in zip(users, scores.round(9), seen):
        ranked = sorted(
            (-score, product)
            for score, product, skip in zip(row.tolist(), products, seen_mask)
            if not skip
        )
        top_k_rows += [
            (user, rank, product, -negated)
            for rank, (negated, product) in enumerate(ranked[:k], start=1)
        ]
    return top_k_rows


def assert_approximate_top_k(
    actual, exact, true_scores: dict, min_recall: float
) -> None:
    """Assert that approximate (query, rank, item, score) rows are correctly ranked and scored, and meet `min_recall`."""
    thresholds = {query: score for query, _, _, score in sorted(exact)}
    for query, rows in groupby(sorted(map(tuple, actual)), lambda row: row[0]):
        _, ranks, items, scores = zip(*rows)
        assert ranks == tuple(range(1, len(set(items)) + 1))
        assert scores == pytest.approx(
            [true_scores[query, item] for item in items], abs=2e-9
        )
        sort_keys = [(-score, item) for score, item in zip(scores, items)]
        assert sort_keys == sorted(sort_keys)
    assert sum(
        score >= thresholds[query] - 1e-9 for query, _, _, score in actual
    ) >= min_recall * len(exact)


@contextmanager
def settings(spark, values: dict):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_small_tasks_and_batches(spark):
    """Temporarily configure small tasks that each receive their rows in many Arrow batches."""
    task_conf = {
        f"spark.shelfrank.{name}": size for name, size in SMALL_TASK_CONFIG.items()
    }
    return settings(
        spark, task_conf | {"spark.sql.execution.arrow.maxBytesPerBatch": 2_048}
    )


@contextmanager
def refusing_unscalable_plans():
    """Fail on any plan containing a join without join keys, an unpartitioned window or a row-at-a-time Python UDF."""
    unscalable = re.compile(
        r"CartesianProduct|NestedLoopJoin|BatchEvalPython|windowspecdefinition\([^,]* (ASC|DESC)"
    )

    def with_plan_check(action):
        def wrapper(table, *args):
            assert not unscalable.search(
                table._jdf.queryExecution().sparkPlan().toString()
            )
            return action(table, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "checkpoint", with_plan_check(DataFrame.checkpoint))
        patch.setattr(DataFrame, "collect", with_plan_check(DataFrame.collect))
        patch.setattr(
            DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
        )
        yield


def record_cell_visits(monkeypatch) -> list[DataFrame]:
    """Record the (cell, query_id, target_id) rows sent to tasks in each pass of a cell search."""
    passes = []
    original_in_cells = TileSearch._in_cells

    def in_cells_spy(search, cells, visits, n_visits):
        passes.append(visits.join(cells.members.select("cell", "target_id"), "cell"))
        return original_in_cells(search, cells, visits, n_visits)

    monkeypatch.setattr(TileSearch, "_in_cells", in_cells_spy)
    return passes


def _file_scans(plan):
    node_type = plan.getClass().getSimpleName()
    if node_type == "FileSourceScanExec":
        yield plan
    elif node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
        yield from _file_scans(
            plan.plan() if node_type.endswith("QueryStageExec") else plan.executedPlan()
        )
    else:
        children = plan.children()
        for i in range(children.size()):
            yield from _file_scans(children.apply(i))


def record_rows_read(monkeypatch) -> Counter:
    """Record the maximum rows read by a single scan of each stored table, according to Spark's scan metrics."""
    rows_read = Counter()

    def with_scan_metrics(action):
        def wrapper(table, *args):
            result = action(table, *args)
            for scan in _file_scans(table._jdf.queryExecution().executedPlan()):
                name = (
                    scan.relation().location().rootPaths().head().getParent().getName()
                )
                rows_read[name] = max(
                    rows_read[name], scan.metrics().apply("numOutputRows").value()
                )
            return result

        return wrapper

    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(
            DataFrame, name, with_scan_metrics(getattr(DataFrame, name))
        )
    return rows_read


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_writing(monkeypatch, table: str, version: int):
    """Fail the job when it writes the given table version, leaving a partially written directory."""
    original_new_folder = TableStore.new_folder

    def failing_new_folder(store, name, number=None):
        version_dir = original_new_folder(store, name, number)
        if f"/{table}/v{version:06d}-" in version_dir:
            Path(version_dir).mkdir(parents=True)
            # Write a deliberately corrupt dummy file.
            Path(version_dir, "part-00000.parquet").write_text("cut off")
            raise SimulatedJobFailure(version_dir)
        return version_dir

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match=f"/{table}/v{version:06d}-"
    ):
        patch.setattr(TableStore, "new_folder", failing_new_folder)
        yield
