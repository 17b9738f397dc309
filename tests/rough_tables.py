"""Build a synthetic dirty copy of the tables for testing, with skewed keys, nulls, duplicates and unknown codes."""

from pathlib import Path

from keelwatch.schemas import INPUT_TABLES
from tests.comparing import connect_duckdb

HOT_TAG = "(SELECT min(tag) FROM equipment)"
HOT_ORDER = "(SELECT min(id) FROM work_orders WHERE status = 'AGUARDANDO_PT')"
HOT_PERMIT = (
    "(SELECT min(id) FROM work_permits WHERE status IN ('APROVADA', 'EM_EXECUCAO'))"
)

# {table: {column: (n, SQL expression)}}: the expression replaces the value in about one in n rows.
CORRUPTION_RULES = {
    "telemetry": {"tag": (3, HOT_TAG)},
    "equipment": {"unidade": (9, "'fpso éluvar'")},
    "people": {"papel": (40, "'ESTAGIARIO'"), "email": (60, "'shared@example.com'")},
    "work_orders": {
        "equipamento_tag": (3, HOT_TAG),
        "status": (30, "'CONCLUIDA '"),
        "solicitante_id": (25, "-7"),
    },
    "work_permits": {
        "ordem_id": (3, HOT_ORDER),
        "status": (30, "'SUSPENSA'"),
        "riscos": (20, """'["Gás", '"""),
    },
    "lockouts": {
        "permissao_id": (3, HOT_PERMIT),
        "cadeado_numero": (4, "'CD-1'"),
        "aplicado_por": (10, "-7"),
    },
    "status_history": {"entidade_id": (3, HOT_ORDER), "entidade": (50, "'os'")},
    "app_requests": {
        "ordem_id": (3, HOT_ORDER),
        "permissao_id": (4, HOT_PERMIT),
        "cadeado_numero": (3, "'CD-2'"),
    },
    "linked_requests": {"cadeado_numero": (3, "'CD-2'")},
    "query_latency": {
        "ts": (3, "(SELECT min(ts) FROM query_latency)"),
        "ms": (50, "'nan'::DOUBLE"),
    },
}
NULL_ONE_IN = 20
DUPLICATE_ONE_IN = 10


def write_dirty_tables(source_dir: str, output_dir: Path) -> str:
    """Write corrupted copies of the input tables, sampling by full-row hash so duplicate rows stay identical."""
    connection = connect_duckdb(source_dir)
    for table in INPUT_TABLES:
        select_exprs = []
        for field in table.fields:
            expr = field.name
            if rule := CORRUPTION_RULES.get(table.name, {}).get(field.name):
                expr = (
                    f"if({_sample_predicate(rule[0], field.name)}, {rule[1]}, {expr})"
                )
            if field.nullable:
                expr = f"if({_sample_predicate(NULL_ONE_IN, 'no ' + field.name)}, NULL, {expr})"
            select_exprs.append(f"{expr} AS {field.name}")
        query = f"SELECT {', '.join(select_exprs)} FROM {table.name} original"
        if not table.key:
            query = f"{query} UNION ALL {query} WHERE {_sample_predicate(DUPLICATE_ONE_IN, 'again')}"
        connection.execute(f"COPY ({query}) TO '{output_dir}/{table.name}.parquet'")
    return str(output_dir)


def _sample_predicate(one_in: int, salt: str) -> str:
    return f"hash(original::VARCHAR || '{salt}') % {one_in} = 0"
