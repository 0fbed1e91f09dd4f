"""Check that each query with a SQL statement returns the same rows as running that statement in DuckDB.

Queries on tables this small spend most of their time waiting, so the selected queries run concurrently and their
results are checked sequentially.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clickmill.catalog import discover_queries
from clickmill.operators.ordering import MIN_RANGE_ROWS_SETTING
from clickmill.statements import has_statement, load_statement
from tests.support import assert_same_table, connect

QUERIES = discover_queries()

SPARK_CONF_BY_DATASET = {
    "sample_dir": {},
    "awkward_dir": {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "5",
        MIN_RANGE_ROWS_SETTING: "20",
    },
    "empty_dir": {"spark.sql.shuffle.partitions": "2"},
}


@pytest.fixture(scope="module")
def results(spark, request):
    def run_query(data_dir, spark_conf, name):
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        return QUERIES[name](session, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (tables, name): pool.submit(
            run_query,
            request.getfixturevalue(tables),
            SPARK_CONF_BY_DATASET[tables],
            name,
        )
        for tables, name in ((case["tables"], case["name"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(filter(has_statement, QUERIES)))
@pytest.mark.parametrize("tables", SPARK_CONF_BY_DATASET)
def test_query_matches_reference_sql(request, results, tables, name):
    with connect(request.getfixturevalue(tables)) as connection:
        assert_same_table(
            results[tables, name].result(),
            connection.sql(load_statement(name)).to_arrow_table(),
        )


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_statement(name)])
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_query_without_reference_sql_handles_empty_tables(results, tables, name):
    result = results[tables, name].result()
    metric_column = {
        "refresh_dashboards": "value",
        "publish_avro_schemas": "unfit_rows",
    }.get(name)
    assert not (
        any(result[metric_column].to_pylist()) if metric_column else result.num_rows
    )
