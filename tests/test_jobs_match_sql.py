"""Check that jobs expressible in SQL match their reference queries on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfrank.cli import JOBS
from shelfrank.plans import (
    purchase_log,
    purchase_log_sql,
    recommenders,
    recommenders_sql,
)
from tests.support import (
    assert_matches_sql,
    use_small_tasks_and_batches,
    refusing_unscalable_plans,
    settings,
)

REFERENCE_SQL_BY_JOB = {
    purchase_log.invoice_file_ingest: purchase_log_sql.INVOICE_FILE_INGEST,
    purchase_log.clean_transactions: purchase_log_sql.CLEAN_TRANSACTIONS,
    purchase_log.purchase_totals: purchase_log_sql.PURCHASE_TOTALS,
    purchase_log.active_core: purchase_log_sql.ACTIVE_CORE,
    purchase_log.keyword_category: purchase_log_sql.KEYWORD_CATEGORY,
    purchase_log.product_dimension: purchase_log_sql.PRODUCT_DIMENSION,
    purchase_log.user_dimension: purchase_log_sql.USER_DIMENSION,
    purchase_log.log_to_dataset: purchase_log_sql.LOG_TO_DATASET,
    purchase_log.log_to_recommendations: purchase_log_sql.LOG_TO_RECOMMENDATIONS,
    recommenders.popular_items: recommenders_sql.POPULAR_ITEMS,
    recommenders.content_profiles: recommenders_sql.CONTENT_PROFILES,
    recommenders.content_recommend: recommenders_sql.CONTENT_RECOMMEND,
    recommenders.content_recommend_jaccard: recommenders_sql.CONTENT_RECOMMEND_JACCARD,
    recommenders.content_predict: recommenders_sql.CONTENT_PREDICT,
    recommenders.user_cf_recommend: recommenders_sql.USER_CF_RECOMMEND,
    recommenders.explain_recommendations: recommenders_sql.EXPLAINED_LISTS,
    recommenders.user_cf_predict: recommenders_sql.USER_CF_PREDICT,
    recommenders.item_cf_recommend: recommenders_sql.ITEM_CF_RECOMMEND,
    recommenders.item_cf_recommend_pruned: recommenders_sql.ITEM_CF_RECOMMEND_PRUNED,
    recommenders.item_cf_predict: recommenders_sql.ITEM_CF_PREDICT,
}

SEARCH_JOBS = [
    recommenders.content_recommend,
    recommenders.content_recommend_jaccard,
    recommenders.user_cf_recommend,
    recommenders.explain_recommendations,
    recommenders.item_cf_recommend,
    recommenders.item_cf_recommend_pruned,
]


def check_selected_jobs(request, spark, data_dir) -> dict:
    """Check the jobs of all selected tests that use the calling fixture, concurrently to keep the cores busy.

    Return one future per job, so each failure is raised in the corresponding test.
    """

    def check_job(job):
        result = job(spark, data_dir)
        if job in REFERENCE_SQL_BY_JOB:
            assert_matches_sql(result, data_dir, REFERENCE_SQL_BY_JOB[job])
        else:
            result.collect()

    jobs = [
        test.callspec.params["job"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {job: pool.submit(check_job, job) for job in reversed(jobs)}


@pytest.fixture(scope="module")
def checked_on_the_shop(request, spark, shop_dir):
    with refusing_unscalable_plans():
        return check_selected_jobs(request, spark, shop_dir)


@pytest.fixture(scope="module")
def checked_on_odd_rows(request, spark, odd_dir):
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        return check_selected_jobs(request, spark, odd_dir)


@pytest.fixture(scope="module")
def checked_in_tiny_tasks(request, spark, odd_dir):
    with use_small_tasks_and_batches(spark), refusing_unscalable_plans():
        return check_selected_jobs(request, spark, odd_dir)


@pytest.fixture(scope="module")
def checked_on_empty_tables(request, spark, empty_dir):
    return check_selected_jobs(request, spark, empty_dir)


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_matches_sql_on_sample_data(checked_on_the_shop, job):
    checked_on_the_shop[job].result()


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_matches_sql_on_edge_cases_in_non_default_time_zone(checked_on_odd_rows, job):
    checked_on_odd_rows[job].result()


@pytest.mark.parametrize("job", SEARCH_JOBS)
def test_search_matches_sql_with_small_tasks_and_batches(checked_in_tiny_tasks, job):
    checked_in_tiny_tasks[job].result()


@pytest.mark.parametrize("job", JOBS.values())
def test_handles_empty_tables(checked_on_empty_tables, job):
    checked_on_empty_tables[job].result()
