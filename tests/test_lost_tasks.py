"""Check that retrying a task after a mid-run failure does not change the result."""

import pytest
from pyspark import TaskContext

from shelfrank import NeuralCF, read_table
from shelfrank.operators import bands, posting_search, shards, tile_search
from shelfrank.operators.tiles import apply_per_tile
from shelfrank.plans import recommenders, recommenders_sql
from tests.support import assert_matches_sql, collect_sorted_rows


def fail_first_task_attempts(monkeypatch) -> None:
    """Make the first task of every tile stage fail once, after the kernel has produced its output."""

    def apply_with_failures(kernel, schema, n_tiles, **inputs):
        def flaky_kernel(**tables):
            yield from kernel(**tables)
            task = TaskContext.get()
            if task.partitionId() == 0 and task.attemptNumber() == 0:
                raise OSError("The executor was lost; made up for the test.")

        return apply_per_tile(flaky_kernel, schema, n_tiles, **inputs)

    for module in (bands, posting_search, shards, tile_search):
        monkeypatch.setattr(module, "apply_per_tile", apply_with_failures)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (recommenders.user_cf_recommend, recommenders_sql.USER_CF_RECOMMEND),
        (recommenders.content_recommend, recommenders_sql.CONTENT_RECOMMEND),
    ],
    ids=["posting search", "tile search"],
)
def test_recommendations_match_sql_after_task_retries(
    spark, odd_dir, monkeypatch, job, sql
):
    fail_first_task_attempts(monkeypatch)
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_training_is_deterministic_across_task_retries(
    spark, odd_dir, store, monkeypatch
):
    baseline = NeuralCF.fit(read_table(spark, odd_dir, "interactions"), epochs=2)
    fail_first_task_attempts(monkeypatch)
    retried = NeuralCF.fit(baseline.ratings, epochs=2)
    assert retried.losses == baseline.losses
    assert collect_sorted_rows(retried.save(store)) == collect_sorted_rows(
        baseline.save(store)
    )
