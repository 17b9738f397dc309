import json
from datetime import UTC, datetime

from keelwatch.catalog import get_query_catalog
from keelwatch.cli import build_parser, main
from keelwatch.functions.clock import MINUTE
from keelwatch.schemas import TELEMETRY, WORK_ORDERS
from tests.building import (
    make_dataframe,
    write_landing_file,
    order,
    person,
    make_reading,
    make_request,
    values,
    write_tables,
)


def parse_cli_args(command_line: str):
    return build_parser(get_query_catalog()).parse_args(
        [*command_line.split(), "--source", "tables"]
    )


def test_cli_options_are_derived_from_query_parameters():
    timestamp = datetime(2025, 1, 2, 3, tzinfo=UTC)
    assert parse_cli_args("refresh_gold --as-of 2025-01-02T03:00").as_of == timestamp
    assert datetime.now(UTC) - parse_cli_args("refresh_gold --as-of now").as_of < MINUTE
    assert [
        parse_cli_args(f"refresh_gold --rebuild {value}").rebuild
        for value in ("yes", "no")
    ] == [True, False]
    assert parse_cli_args("order_list --status= --page 1").status is None
    assert parse_cli_args("order_title_search --terms filtro eixo").terms == [
        "filtro",
        "eixo",
    ]
    assert parse_cli_args(
        "telemetry_append_new --deliveries ..2025-01-02T03:00"
    ).deliveries == [(None, timestamp)]


def test_database_config_loads_from_file_and_repr_hides_password(tmp_path):
    # These are fake test credentials.
    config = {
        "url": "jdbc:postgresql://db.example.com/app",
        "options": {"user": "reader", "password": "made-up"},
    }
    (tmp_path / "app.json").write_text(json.dumps(config))
    database = parse_cli_args(
        f"backlog_by_unit --database {tmp_path}/app.json"
    ).database
    assert database.options == config["options"]
    assert "made-up" not in repr(database)


def test_help_lists_every_query():
    help_text = build_parser(get_query_catalog()).format_help()
    assert all(name in help_text for name in get_query_catalog())


def test_query_reads_job_output_through_overlay(spark, tmp_path, capsys):
    transition_request = make_request(
        1, "mudar_os", ordem_id=1, version=1, para_status="PLANEJADA"
    )
    source_dir = write_tables(
        tmp_path / "source",
        people=[person()],
        work_orders=[order()],
        app_requests=[transition_request],
    )
    main(
        [
            "apply_order_transitions",
            "--source",
            source_dir,
            "--target",
            f"{tmp_path}/store",
        ]
    )
    assert "applied" in capsys.readouterr().out
    main(
        [
            "orders_by_status",
            "--source",
            source_dir,
            "--overlay",
            f"{tmp_path}/store",
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert values(spark.read.parquet(f"{tmp_path}/result"), "status") == ["PLANEJADA"]


def test_query_reads_catalog_tables(spark, tmp_path):
    spark.sql(f"CREATE SCHEMA maintenance LOCATION '{tmp_path}/schema'")
    make_dataframe(spark, WORK_ORDERS, [order()]).write.saveAsTable(
        "maintenance.work_orders"
    )
    main(
        [
            "backlog_by_unit",
            "--catalog-schema",
            "maintenance",
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert values(spark.read.parquet(f"{tmp_path}/result"), "unidade", "backlog") == [
        ("North", 1)
    ]


def test_stream_source_is_configured_from_cli_options(spark, tmp_path):
    landing_path = write_landing_file(
        tmp_path / "landing", TELEMETRY, [make_reading(), make_reading()]
    )
    main(
        [
            "stream_daily_telemetry",
            "--source",
            str(tmp_path),
            "--landing",
            landing_path,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert values(spark.read.parquet(f"{tmp_path}/result"), "leituras") == [2]
