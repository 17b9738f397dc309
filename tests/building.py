"""Factories for synthetic rows with sensible defaults, so that each test specifies only the relevant fields."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from keelwatch.functions.clock import DAY, DEFAULT_AS_OF, SECOND
from keelwatch.schemas import INPUT_TABLES, Table
from keelwatch.signals import SIGNAL_COLUMNS
from tests.comparing import collect_sorted_rows

NOW = DEFAULT_AS_OF
NORMAL_SIGNALS = (2.0, 60.0, 100.0, 200.0)


def machine(tag: str = "M", **values) -> dict:
    return {
        "tag": tag,
        "nome": f"Machine {tag}",
        "tipo": "BOMBA",
        "unidade": "North",
    } | values


def change(version: int, change_type: str, tag: str, **values) -> dict:
    return machine(tag, **values) | {
        "change_type": change_type,
        "commit_version": version,
        "commit_ts": NOW,
    }


def make_reading(
    tag: str | None = "M",
    at: datetime | None = NOW,
    signals: tuple = NORMAL_SIGNALS,
    **values,
) -> dict:
    signal_values = dict(zip(SIGNAL_COLUMNS, signals, strict=True))
    return (
        {"tag": tag, "leitura_em": at, "recebido_em": at or NOW}
        | signal_values
        | values
    )


def make_drift_readings(tag: str = "M", **latest_signals: float | None) -> list[dict]:
    """Return a normal baseline reading and a latest reading with the given signal overrides."""
    return [make_reading(tag, NOW - 11 * DAY), make_reading(tag, NOW, **latest_signals)]


def person(id: int = 1, papel: str = "TECNICO", **values) -> dict:
    identity = {"id": id, "nome": f"Person {id}", "email": f"{id}@example.com"}
    return (
        identity
        | {
            "papel": papel,
            "unidade": "North",
            "ativo": True,
            "criado_em": NOW - 900 * DAY,
        }
        | values
    )


def order(id: int = 1, status: str = "ABERTA", **values) -> dict:
    return {
        "id": id,
        "numero": f"OS-2025-{id:06d}",
        "equipamento_tag": "M",
        "unidade": "North",
        "tipo": "CORRETIVA",
        "prioridade": "P3",
        "status": status,
        "origem": "MANUAL",
        "titulo": f"Order {id}",
        "solicitante_id": 1,
        "data_abertura": NOW - 2 * DAY,
        "version": 1,
        "atualizado_em": NOW - DAY,
    } | values


def make_permit(id: int = 1, status: str = "SOLICITADA", **values) -> dict:
    return {
        "id": id,
        "numero": f"PT-2025-{id:05d}",
        "ordem_id": 1,
        "tipo": "GERAL",
        "status": status,
        "riscos": "[]",
        "validade_horas": 8,
        "solicitante_id": 1,
        "criada_em": NOW - DAY,
        "version": 1,
        "atualizado_em": NOW - DAY,
    } | values


def make_lockout(id: int = 1, **values) -> dict:
    isolation = {
        "ponto_isolamento": "Breaker",
        "tipo_energia": "ELETRICA",
        "cadeado_numero": f"CD-{id}",
    }
    return (
        {"id": id, "permissao_id": 1, "aplicado_por": 1, "aplicado_em": NOW - DAY}
        | isolation
        | values
    )


def make_event(id: int, de_status: str | None, para_status: str, **values) -> dict:
    transition = {"de_status": de_status, "para_status": para_status}
    return (
        {
            "id": id,
            "entidade": "OS",
            "entidade_id": 1,
            "criado_em": NOW - DAY + id * SECOND,
        }
        | transition
        | values
    )


def make_request(request_id: int, acao: str, **values) -> dict:
    return {
        "request_id": request_id,
        "acao": acao,
        "usuario_id": 1,
        "recebido_em": NOW + request_id * SECOND,
    } | values


def timing(ms: float | None, **values) -> dict:
    return {"consulta": "list", "ts": NOW, "conexao": 0, "ms": ms, "ok": True} | values


def to_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    unknown_columns = {column for row in rows for column in row} - set(table.columns)
    assert not unknown_columns, f"{table.name} has no {unknown_columns}"
    return pa.Table.from_pylist(
        rows,
        pa.schema(field.with_nullable(True) for field in to_arrow_schema(table.schema)),
    )


def make_dataframe(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows))


def write_tables(folder: Path, **given: list[dict]) -> str:
    """Write every input table as Parquet and return the folder path. Tables without given rows are empty."""
    assert set(given) <= {table.name for table in INPUT_TABLES}
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            to_arrow_table(table, given.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def write_landing_file(folder: Path, table: Table, rows: list[dict]) -> str:
    """Write the rows to a new Parquet file in a landing folder."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
    )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the columns as tuples, or as scalars if one column is given, sorted with nulls last."""
    rows = (
        tuple(row.values())
        for row in collect_sorted_rows(df.select(*columns or df.columns))
    )
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows
