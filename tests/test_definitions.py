"""Check that every query with a SQL definition returns the same results as that definition.

Each query is compared twice: on the sample tables, and on a dirty copy with Spark settings that force the code
paths for skewed keys and large tables.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from keelwatch.catalog import get_query_catalog
from keelwatch.definitions import load_sql_definition, has_sql_definition
from tests.comparing import assert_matches_sql
from tests.conftest import STRESS_SPARK_CONF

QUERIES = {
    name: query
    for name, query in get_query_catalog().items()
    if has_sql_definition(name)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tables, rough_tables):
    """Run the selected comparisons concurrently, since each is dominated by single-threaded query planning."""
    stress_session = spark.newSession()
    for key, value in STRESS_SPARK_CONF.items():
        stress_session.conf.set(key, value)
    conditions = {"sample": (spark, tables), "strained": (stress_session, rough_tables)}

    def run_comparison(name: str, condition: str) -> DataFrame:
        session, source_dir = conditions[condition]
        result_df = QUERIES[name](session, source_dir)
        assert_matches_sql(result_df, source_dir, load_sql_definition(name))
        return result_df

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            item.name: pool.submit(run_comparison, **item.callspec.params)
            for item in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("condition", ["sample", "strained"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(request, comparisons, capsys, name, condition):
    comparisons[request.node.name].result().explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", capsys.readouterr().out
    )


def test_unknown_query_name_raises_lookup_error():
    with pytest.raises(LookupError):
        load_sql_definition("nothing_of_the_kind")
