"""Schemas of the input and gold tables. A table written by only one job is defined alongside that job."""

from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
HOURS = DecimalType(8, 2)
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def required(name: str, data_type: DataType, comment: str) -> StructField:
    return StructField(name, data_type, False, {"comment": comment})


def optional(name: str, data_type: DataType, comment: str) -> StructField:
    return StructField(name, data_type, True, {"comment": comment})


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, primary key (empty for log tables) and columns with comments.

    `dated_by` sets a large table's partition column: timestamps are partitioned by UTC day, and dates by month.
    `peaks` maps names to SQL expressions whose high-water marks the store retains, even after rows are deleted.
    """

    name: str
    key: list[str]
    fields: list[StructField]
    dated_by: str | None = None
    peaks: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType(self.fields)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def field(self, column: str) -> StructField:
        return self.schema[column]

    def named(self, name: str) -> "Table":
        return replace(self, name=name)

    def with_fields(self, *fields: StructField) -> "Table":
        return replace(self, fields=[*self.fields, *fields])

    def without(self, *columns: str) -> "Table":
        return replace(
            self, fields=[field for field in self.fields if field.name not in columns]
        )


# Extracts the trailing serial from a business number such as OS-2025-000042.
SERIAL_EXPR = "try_cast(regexp_extract(numero, '-([0-9]{1,18})$', 1) AS BIGINT)"

SIGNAL_FIELDS = [
    optional("vibracao_mm_s", DOUBLE, "Vibration, mm/s"),
    optional("temperatura_c", DOUBLE, "Temperature, degrees Celsius"),
    optional("pressao_bar", DOUBLE, "Pressure, bar"),
    optional("corrente_a", DOUBLE, "Current, A"),
]

TELEMETRY = Table(
    "telemetry",
    [],
    [
        optional("tag", STRING, "Machine"),
        optional("unidade", STRING, "Unit of the machine"),
        optional("tipo", STRING, "Type of the machine"),
        optional("leitura_em", TIMESTAMP, "When the reading was measured"),
        *SIGNAL_FIELDS,
        required("recebido_em", TIMESTAMP, "When the reading landed"),
    ],
    dated_by="leitura_em",
)

EQUIPMENT = Table(
    "equipment",
    ["tag"],
    [
        required("tag", STRING, "Machine identifier"),
        optional("nome", STRING, "Name"),
        optional("tipo", STRING, "Type of machine"),
        optional("unidade", STRING, "Unit (vessel) where it is installed"),
        optional("sistema", STRING, "Plant system"),
        optional("criticidade", STRING, "Criticality, A (highest) to C"),
        optional("fabricante", STRING, "Maker"),
        optional("modelo", STRING, "Model"),
        optional("potencia_kw", INT, "Power, kW"),
        optional("data_instalacao", DATE, "Date of installation"),
    ],
)

EQUIPMENT_CSV = Table(
    "equipment_csv",
    ["linha"],
    [
        required("linha", LONG, "Position in the export; higher is newer"),
        required("texto", STRING, "One raw CSV line"),
    ],
)

EQUIPMENT_CHANGES = Table(
    "equipment_changes",
    [],
    [
        *EQUIPMENT.fields,
        required(
            "change_type", STRING, "insert, update_preimage, update_postimage or delete"
        ),
        required("commit_version", LONG, "Version of the master that made the change"),
        required("commit_ts", TIMESTAMP, "When that version was committed"),
    ],
)

PEOPLE = Table(
    "people",
    ["id"],
    [
        required("id", LONG, "Person"),
        required("nome", STRING, "Name"),
        required("email", STRING, "E-mail address"),
        required("papel", STRING, "Role"),
        optional("unidade", STRING, "Unit, for roles that are tied to one"),
        required("ativo", BOOLEAN, "Whether the person may act"),
        required("criado_em", TIMESTAMP, "When the person was registered"),
    ],
)

WORK_ORDERS = Table(
    "work_orders",
    ["id"],
    [
        required("id", LONG, "Order"),
        required("numero", STRING, "Business number"),
        required("equipamento_tag", STRING, "Machine"),
        required("unidade", STRING, "Unit of the machine when the order was opened"),
        required("tipo", STRING, "Corrective, preventive or predictive"),
        required("prioridade", STRING, "Priority, P1 (highest) to P4"),
        required("status", STRING, "Step of the order workflow"),
        required("origem", STRING, "Raised by hand or from a health score"),
        required("titulo", STRING, "Title"),
        optional("descricao", STRING, "Free text"),
        required("solicitante_id", LONG, "Requester"),
        optional("responsavel_id", LONG, "Assignee"),
        required("data_abertura", TIMESTAMP, "When it was opened"),
        optional("data_prevista", DATE, "Due date"),
        optional("data_inicio", TIMESTAMP, "When work started"),
        optional("data_conclusao", TIMESTAMP, "When work ended"),
        optional("horas_indisponivel", HOURS, "Downtime, hours"),
        required("version", INT, "Rises with each change; the optimistic lock"),
        required("atualizado_em", TIMESTAMP, "Last change"),
    ],
    peaks={"work_orders": "id", "serial": SERIAL_EXPR},
)

WORK_PERMITS = Table(
    "work_permits",
    ["id"],
    [
        required("id", LONG, "Permit"),
        required("numero", STRING, "Business number"),
        required("ordem_id", LONG, "Order that it covers"),
        required("tipo", STRING, "Kind of hazardous work"),
        required("status", STRING, "Step of the permit workflow"),
        required("riscos", STRING, "Hazards, a JSON array of strings"),
        optional("medidas_controle", STRING, "Precautions"),
        required("validade_horas", INT, "Hours for which an approval holds"),
        required("solicitante_id", LONG, "Requester"),
        optional("aprovador_id", LONG, "Who approved or rejected it"),
        optional("comentario_decisao", STRING, "Comment on the decision"),
        optional("validade_inicio", TIMESTAMP, "Start of validity"),
        optional("validade_fim", TIMESTAMP, "End of validity"),
        required("criada_em", TIMESTAMP, "When it was asked for"),
        optional("decidida_em", TIMESTAMP, "When it was decided"),
        required("version", INT, "Rises with each change; the optimistic lock"),
        required("atualizado_em", TIMESTAMP, "Last change"),
        optional("requer_loto", BOOLEAN, "Whether work needs a lockout; null means no"),
    ],
    peaks={"work_permits": "id", "serial": SERIAL_EXPR, "work_orders": "ordem_id"},
)

LOCKOUTS = Table(
    "lockouts",
    ["id"],
    [
        required("id", LONG, "Lockout"),
        required("permissao_id", LONG, "Permit under which the padlock was put on"),
        required("ponto_isolamento", STRING, "Isolation point"),
        required("tipo_energia", STRING, "Energy that is isolated"),
        required("cadeado_numero", STRING, "Padlock"),
        required("aplicado_por", LONG, "Who put it on"),
        required("aplicado_em", TIMESTAMP, "When it was put on"),
        optional("removido_por", LONG, "Who took it off"),
        optional("removido_em", TIMESTAMP, "When it was taken off; null while active"),
    ],
    peaks={"lockouts": "id", "work_permits": "permissao_id"},
)

STATUS_HISTORY = Table(
    "status_history",
    ["id"],
    [
        required("id", LONG, "Event, in order of insertion"),
        required("entidade", STRING, "OS for an order, PT for a permit"),
        required("entidade_id", LONG, "The order or permit"),
        optional("de_status", STRING, "Status before; null on a first event"),
        required("para_status", STRING, "Status after"),
        optional("usuario_id", LONG, "Who acted"),
        optional("comentario", STRING, "Comment"),
        required("criado_em", TIMESTAMP, "When it happened"),
    ],
    peaks={
        "status_history": "id",
        "work_orders": "if(entidade = 'OS', entidade_id, NULL)",
        "work_permits": "if(entidade = 'PT', entidade_id, NULL)",
    },
)

ORDER_IMPORTS = Table(
    "order_imports",
    ["linha"],
    [
        required("linha", LONG, "Position in the import"),
        optional("equipamento_tag", STRING, "Machine"),
        optional("unidade", STRING, "Unit"),
        optional("tipo", STRING, "Order type"),
        optional("prioridade", STRING, "Priority"),
        optional("status", STRING, "Order status"),
        optional("origem", STRING, "Origin"),
        optional("titulo", STRING, "Title"),
        optional("solicitante_id", LONG, "Requester"),
        optional("data_abertura", TIMESTAMP, "When it was opened"),
        optional("data_inicio", TIMESTAMP, "When work started"),
        optional("data_conclusao", TIMESTAMP, "When work ended"),
        optional("horas_indisponivel", DOUBLE, "Downtime, hours"),
    ],
)

APP_REQUESTS = Table(
    "app_requests",
    [],
    [
        required(
            "request_id", LONG, "Order of submission; rows that share it are copies"
        ),
        required("recebido_em", TIMESTAMP, "When the request arrived"),
        required("acao", STRING, "Action asked for"),
        optional("usuario_id", LONG, "Who asks"),
        optional("ordem_id", LONG, "Target order"),
        optional("permissao_id", LONG, "Target permit"),
        optional("bloqueio_id", LONG, "Target lockout"),
        optional("version", INT, "Version of the target that the person saw"),
        optional("equipamento_tag", STRING, "Machine of a new order"),
        optional("tipo", STRING, "Type of a new order or permit"),
        optional("prioridade", STRING, "Order priority"),
        optional("titulo", STRING, "Order title"),
        optional("descricao", STRING, "Order description"),
        optional("responsavel_id", LONG, "Order assignee"),
        optional("data_prevista", DATE, "Order due date"),
        optional("para_status", STRING, "Status to move the order to"),
        optional("comentario", STRING, "Comment"),
        optional("riscos", ArrayType(STRING), "Hazards of a new permit"),
        optional("validade_horas", INT, "Validity of a new permit, hours"),
        optional("requer_loto", BOOLEAN, "Whether a new permit needs a lockout"),
        optional("ponto_isolamento", STRING, "Isolation point of a new lockout"),
        optional("tipo_energia", STRING, "Energy of a new lockout"),
        optional("cadeado_numero", STRING, "Padlock of a new lockout"),
        optional(
            "horas_indisponivel", HOURS, "Downtime reported when closing a permit"
        ),
    ],
)

LINKED_REQUESTS = APP_REQUESTS.named("linked_requests").with_fields(
    optional("medidas_controle", STRING, "Precautions of a new permit"),
    optional(
        "ordem_ref",
        LONG,
        "The request that created the target order, in place of its id",
    ),
    optional(
        "permissao_ref",
        LONG,
        "The request that created the target permit, in place of its id",
    ),
    optional(
        "bloqueio_ref",
        LONG,
        "The request that created the target lockout, in place of its id",
    ),
)

QUERY_LATENCY = Table(
    "query_latency",
    [],
    [
        required("consulta", STRING, "Name of the query"),
        required("ts", TIMESTAMP, "When it ended"),
        required("conexao", INT, "Connection slot"),
        optional("ms", DOUBLE, "Duration, milliseconds"),
        required("ok", BOOLEAN, "Whether it succeeded"),
        optional("comando", STRING, "Statement text"),
    ],
)

DAILY_TELEMETRY = Table(
    "daily_telemetry",
    ["tag", "data"],
    [
        required("tag", STRING, "Machine"),
        required("data", DATE, "UTC day of the readings"),
        required("leituras", LONG, "Readings behind the means, whatever their signals"),
        *SIGNAL_FIELDS,
    ],
    dated_by="data",
)

EQUIPMENT_HEALTH = Table(
    "equipment_health",
    ["tag"],
    [
        required("tag", STRING, "Machine"),
        optional("unidade", STRING, "Unit of the machine"),
        required("health_score", DOUBLE, "0 to 100, where 100 is healthy"),
        required("risco", STRING, "BAIXO, MEDIO, ALTO or CRITICO"),
        required("prob_falha_30d", DOUBLE, "Probability of a failure within 30 days"),
        optional("principal_sinal", STRING, "The worst signal, in words"),
        optional("recomendacao", STRING, "What to inspect"),
        required("os_corretivas_abertas", LONG, "Open corrective orders"),
        required("ultima_leitura", TIMESTAMP, "Latest reading"),
        required("atualizado_em", TIMESTAMP, "When the score was computed"),
    ],
)

UNIT_KPIS = Table(
    "unit_kpis",
    ["unidade", "data_referencia"],
    [
        required("unidade", STRING, "Unit"),
        required("data_referencia", DATE, "UTC day of the run"),
        required(
            "disponibilidade_pct",
            DOUBLE,
            "Share of machine hours without downtime over 30 days, percent",
        ),
        optional(
            "mttr_horas",
            DOUBLE,
            "Mean downtime of the corrective orders concluded in 30 days",
        ),
        required("backlog_os", LONG, "Open orders"),
        required("equipamentos_risco_alto", LONG, "Machines at high or critical risk"),
        optional("health_score_medio", DOUBLE, "Mean health score"),
        required("atualizado_em", TIMESTAMP, "When the KPIs were computed"),
    ],
)

# Extra column that a serving copy adds to its source table's schema.
LAKE_VERSION = optional(
    "versao", INT, "Version of the lake table that last changed the row"
)

# Store tables that hold the rows jobs add to application-owned tables.
ADDED_ROW_TABLES = {
    table.name: table.named(f"added_{table.name}")
    for table in (WORK_ORDERS, STATUS_HISTORY)
}

LAKE_TABLES = (TELEMETRY, EQUIPMENT)
APPLICATION_TABLES = (PEOPLE, WORK_ORDERS, WORK_PERMITS, LOCKOUTS, STATUS_HISTORY)
FEED_TABLES = (
    EQUIPMENT_CSV,
    EQUIPMENT_CHANGES,
    ORDER_IMPORTS,
    APP_REQUESTS,
    LINKED_REQUESTS,
    QUERY_LATENCY,
)
INPUT_TABLES = (*LAKE_TABLES, *APPLICATION_TABLES, *FEED_TABLES)
GOLD_TABLES = (DAILY_TELEMETRY, EQUIPMENT_HEALTH, UNIT_KPIS)
