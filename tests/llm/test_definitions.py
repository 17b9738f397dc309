import duckdb
import pytest

from keelwatch.definitions import load_sql_definition, has_sql_definition
from keelwatch.llm.queries import REPORTS
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "report", [report for report in REPORTS if has_sql_definition(report.__name__)]
)
def test_report_matches_sql_definition(spark, small_tables, report):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{small_tables}/{table}.parquet").create_view(table)
    assert_same_rows(
        report(spark, small_tables),
        connection.sql(load_sql_definition(report.__name__)).to_arrow_table(),
    )
