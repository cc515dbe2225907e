import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import settings


@pytest.fixture(autouse=True)
def few_partitions_and_scalable_plans(request):
    if "spark" not in request.fixturenames:
        yield
        return
    request.getfixturevalue("scalable_plans")
    with settings(
        request.getfixturevalue("spark"), {"spark.sql.shuffle.partitions": 3}
    ):
        yield


@pytest.fixture
def unmerged_shuffles(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to mimic execution on large data."""
    options = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, options):
        yield


@pytest.fixture
def no_python_tasks(few_partitions_and_scalable_plans):
    """Fail on any plan that runs Python on the executors."""

    def with_plan_check(action):
        def wrapper(df, *args):
            assert not re.search(
                "Python|Pandas|Arrow", df._jdf.queryExecution().sparkPlan().toString()
            )
            return action(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "checkpoint", with_plan_check(DataFrame.checkpoint))
        patch.setattr(DataFrame, "collect", with_plan_check(DataFrame.collect))
        yield


@pytest.fixture
def stored(spark, tmp_path):
    """Provide a function that writes DataFrames as Parquet tables and returns their data directory."""

    def write(**tables):
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / "tables" / f"{name}.parquet"))
        return str(tmp_path / "tables")

    return write
