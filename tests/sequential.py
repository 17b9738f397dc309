"""Reference implementation of the application that processes requests sequentially using in-memory dictionaries."""

import json
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace

import pyarrow.parquet as pq

from keelwatch import codes
from keelwatch.functions.clock import HOUR, MICROSECOND
from keelwatch.schemas import LOCKOUTS, STATUS_HISTORY, WORK_ORDERS, WORK_PERMITS, Table


class RequestRejectedError(Exception):
    pass


def require(condition: object, reason: str) -> None:
    if not condition:
        raise RequestRejectedError(reason)


class Sequential:
    """Apply requests in order, storing table state in `rows`, results in `outcomes` and new row IDs in `created`."""

    def __init__(self, source_dir: str, queue_table: str = "app_requests"):
        def load_table(name: str, key: str) -> dict:
            return {
                row[key]: row
                for row in pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
            }

        self.rows = {
            table: load_table(table.name, "id")
            for table in (WORK_ORDERS, WORK_PERMITS, LOCKOUTS, STATUS_HISTORY)
        }
        self.created = {table: {} for table in self.rows}
        self.last_ids = {
            table: max([0, *rows, *self.mentions(table)])
            for table, rows in self.rows.items()
        }
        self.people = load_table("people", "id")
        self.machines = load_table("equipment", "tag")
        self.queue = load_table(queue_table, "request_id")
        self.outcomes = {}
        self.asked = None

    def run(self) -> "Sequential":
        for request_id in sorted(self.queue):
            self.asked = SimpleNamespace(**self.queue[request_id])
            for table, prefix in {
                WORK_ORDERS: "ordem",
                WORK_PERMITS: "permissao",
                LOCKOUTS: "bloqueio",
            }.items():
                setattr(self.asked, f"{prefix}_id", self.meant(table, prefix))
            try:
                require(self.asked.acao in codes.ALL_ACTIONS, "invalid")
                getattr(self, self.asked.acao)(self.asked)
                self.outcomes[request_id] = "applied"
            except RequestRejectedError as error:
                self.outcomes[request_id] = str(error)
        return self

    def criar_os(self, request):
        has_valid_codes = (
            request.tipo in codes.ORDER_TYPES and request.prioridade in codes.PRIORITIES
        )
        require(
            has_valid_codes
            and request.equipamento_tag is not None
            and 3 <= len(request.titulo or "") <= 200,
            "invalid",
        )
        unit = self.machines.get(request.equipamento_tag, {}).get("unidade")
        require(unit is not None, "unknown_equipment")
        self.sender()
        fields = self.sent(
            "equipamento_tag",
            "tipo",
            "prioridade",
            "titulo",
            "descricao",
            "data_prevista",
        )
        order = self.insert(
            WORK_ORDERS,
            unidade=unit,
            origem="MANUAL",
            data_abertura=request.recebido_em,
            **fields,
        )
        order.update(
            numero=f"OS-{request.recebido_em.year}-{order['id']:06d}",
            solicitante_id=request.usuario_id,
        )
        self.move("OS", order, "ABERTA", request.comentario)

    def editar_os(self, request):
        fields = self.sent(
            "titulo", "descricao", "prioridade", "responsavel_id", "data_prevista"
        )
        require(
            3 <= len(fields.get("titulo", "any")) <= 200
            and fields.get("prioridade", "P1") in codes.PRIORITIES,
            "invalid",
        )
        order = self.current_order()
        require(order["status"] not in ("CONCLUIDA", "CANCELADA"), "final")
        require(
            request.responsavel_id is None or request.responsavel_id in self.people,
            "bad_assignee",
        )
        require(fields, "empty")
        order.update(
            fields, version=order["version"] + 1, atualizado_em=request.recebido_em
        )

    def mudar_os(self, request):
        require(request.para_status is not None, "invalid")
        order = self.current_order()
        require(
            (order["status"], request.para_status) in codes.MANUAL_ORDER_TRANSITIONS,
            "illegal",
        )
        if request.para_status == "CANCELADA":
            for permit in self.permits_of(order, "SOLICITADA", "APROVADA"):
                self.move("PT", permit, "CANCELADA", "OS cancelada")
        self.move("OS", order, request.para_status, request.comentario)

    def criar_pt(self, request):
        fields = {"validade_horas": 8, "requer_loto": False} | self.sent(
            "validade_horas", "requer_loto", "tipo"
        )
        fields |= self.sent("medidas_controle")
        require(
            request.tipo in codes.PERMIT_TYPES and 1 <= fields["validade_horas"] <= 24,
            "invalid",
        )
        self.sender()
        order = self.find(WORK_ORDERS, request.ordem_id)
        require(order["status"] in ("PLANEJADA", "AGUARDANDO_PT"), "wrong_status")
        require(
            not self.permits_of(order, "SOLICITADA", "APROVADA", "EM_EXECUCAO"),
            "in_progress",
        )
        hazards = json.dumps(
            request.riscos or [], ensure_ascii=False, separators=(",", ":")
        )
        permit = self.insert(
            WORK_PERMITS,
            ordem_id=order["id"],
            riscos=hazards,
            criada_em=request.recebido_em,
            **fields,
        )
        permit.update(
            numero=f"PT-{request.recebido_em.year}-{permit['id']:05d}",
            solicitante_id=request.usuario_id,
        )
        self.move("PT", permit, "SOLICITADA", None)
        if order["status"] == "PLANEJADA":
            self.move("OS", order, "AGUARDANDO_PT", "PT solicitada")

    def aprovar(self, request):
        permit, order = self.decidable_permit()
        require(not self.permits_of(order, "APROVADA", "EM_EXECUCAO"), "already_active")
        self.decide(
            permit,
            "APROVADA",
            request.recebido_em,
            request.recebido_em + permit["validade_horas"] * HOUR,
        )

    def rejeitar(self, request):
        self.decide(self.decidable_permit()[0], "REJEITADA", None, None)

    def iniciar(self, request):
        permit, order = self.current_permit("APROVADA")
        require(
            permit["validade_fim"] is None
            or request.recebido_em <= permit["validade_fim"],
            "expired",
        )
        require(
            not permit["requer_loto"] or self.padlocks_on("permissao_id", permit["id"]),
            "no_lockout",
        )
        if order["status"] == "AGUARDANDO_PT":
            order["data_inicio"] = request.recebido_em
            self.move(
                "OS", order, "EM_EXECUCAO", f"Início autorizado pela {permit['numero']}"
            )
        self.move("PT", permit, "EM_EXECUCAO", request.comentario)

    def encerrar(self, request):
        downtime_hours = request.horas_indisponivel
        require(downtime_hours is None or downtime_hours >= 0, "invalid")
        permit, order = self.current_permit("EM_EXECUCAO")
        require(not self.padlocks_on("permissao_id", permit["id"]), "locked")
        if order["status"] == "EM_EXECUCAO":
            if downtime_hours is None and order["data_inicio"]:
                elapsed_hours = Decimal(
                    (request.recebido_em - order["data_inicio"]) // MICROSECOND
                ) / (HOUR // MICROSECOND)
                downtime_hours = elapsed_hours.quantize(Decimal("0.01"), ROUND_HALF_UP)
            order.update(
                data_conclusao=request.recebido_em, horas_indisponivel=downtime_hours
            )
            self.move("OS", order, "CONCLUIDA", request.comentario)
        self.move("PT", permit, "ENCERRADA", request.comentario)

    def aplicar_bloqueio(self, request):
        has_valid_isolation = (
            len(request.ponto_isolamento or "") >= 2
            and request.tipo_energia in codes.ENERGY_TYPES
        )
        require(has_valid_isolation and request.cadeado_numero, "invalid")
        self.sender()
        require(
            self.find(WORK_PERMITS, request.permissao_id)["status"]
            in ("APROVADA", "EM_EXECUCAO"),
            "wrong_status",
        )
        require(
            not self.padlocks_on("cadeado_numero", request.cadeado_numero), "in_use"
        )
        fields = self.sent(
            "permissao_id", "ponto_isolamento", "tipo_energia", "cadeado_numero"
        )
        self.insert(
            LOCKOUTS,
            aplicado_por=request.usuario_id,
            aplicado_em=request.recebido_em,
            **fields,
        )
        comment = f"Cadeado {request.cadeado_numero} em {request.ponto_isolamento}"
        self.log("PT", request.permissao_id, None, "LOTO_APLICADO", comment)

    def remover_bloqueio(self, request):
        self.sender()
        lockout = self.find(LOCKOUTS, request.bloqueio_id)
        require(lockout["permissao_id"] == request.permissao_id, "not_found")
        require(lockout["removido_em"] is None, "already_removed")
        lockout.update(removido_por=request.usuario_id, removido_em=request.recebido_em)
        self.log(
            "PT",
            request.permissao_id,
            None,
            "LOTO_REMOVIDO",
            f"Cadeado {lockout['cadeado_numero']} removido",
        )

    def sent(self, *columns: str) -> dict:
        return {
            column: value
            for column in columns
            if (value := getattr(self.asked, column, None)) is not None
        }

    def sender(self) -> dict:
        user = self.people.get(self.asked.usuario_id, defaultdict(bool))
        require(user["ativo"], "bad_user")
        return user

    def find(self, table: Table, row_id: int | None) -> dict:
        require(row_id in self.rows[table], "not_found")
        return self.rows[table][row_id]

    def meant(self, table: Table, prefix: str) -> int | None:
        """Resolve the target row ID. Rows created by a queue with `_ref` columns resolve only by reference."""
        reference = getattr(self.asked, f"{prefix}_ref", None)
        row_id = getattr(self.asked, f"{prefix}_id")
        if reference is not None:
            return self.created[table].get(reference)
        return (
            None
            if hasattr(self.asked, f"{prefix}_ref")
            and row_id in self.created[table].values()
            else row_id
        )

    def mentions(self, table: Table) -> list[int]:
        relationships = {
            WORK_ORDERS: ("OS", WORK_PERMITS, "ordem_id"),
            WORK_PERMITS: ("PT", LOCKOUTS, "permissao_id"),
        }
        entity, child_table, foreign_key = relationships.get(table, (None, table, "id"))
        events = (
            row
            for row in self.rows[STATUS_HISTORY].values()
            if row["entidade"] == entity
        )
        return [
            *(row[foreign_key] for row in self.rows[child_table].values()),
            *(row["entidade_id"] for row in events),
        ]

    def current_order(self) -> dict:
        require(self.asked.version is not None, "invalid")
        self.sender()
        order = self.find(WORK_ORDERS, self.asked.ordem_id)
        require(order["version"] == self.asked.version, "stale")
        return order

    def current_permit(self, expected_status: str) -> tuple[dict, dict]:
        require(self.asked.version is not None, "invalid")
        self.sender()
        permit = self.find(WORK_PERMITS, self.asked.permissao_id)
        order = self.find(WORK_ORDERS, permit["ordem_id"])
        require(permit["version"] == self.asked.version, "stale")
        require(permit["status"] == expected_status, "wrong_status")
        return permit, order

    def decidable_permit(self) -> tuple[dict, dict]:
        permit, order = self.current_permit("SOLICITADA")
        require(self.sender()["papel"] in ("SUPERVISOR", "SEGURANCA"), "not_approver")
        require(self.asked.acao == "aprovar" or self.asked.comentario, "no_reason")
        require(self.asked.usuario_id != permit["solicitante_id"], "own_permit")
        return permit, order

    def permits_of(self, order: dict, *statuses: str) -> list[dict]:
        permits = (
            permit
            for permit in self.rows[WORK_PERMITS].values()
            if permit["ordem_id"] == order["id"]
        )
        return sorted(
            (permit for permit in permits if permit["status"] in statuses),
            key=lambda permit: permit["id"],
        )

    def padlocks_on(self, column: str, value: object) -> bool:
        return any(
            row[column] == value and row["removido_em"] is None
            for row in self.rows[LOCKOUTS].values()
        )

    def decide(self, permit: dict, status: str, valid_from, valid_until) -> None:
        permit.update(
            validade_inicio=valid_from,
            validade_fim=valid_until,
            decidida_em=self.asked.recebido_em,
        )
        permit.update(
            aprovador_id=self.asked.usuario_id, comentario_decisao=self.asked.comentario
        )
        self.move("PT", permit, status, self.asked.comentario)

    def insert(self, table: Table, **values) -> dict:
        row_id = self.created[table][self.asked.request_id] = self.last_ids[table] = (
            self.last_ids[table] + 1
        )
        self.rows[table][row_id] = (
            dict.fromkeys(table.columns) | values | {"id": row_id}
        )
        return self.rows[table][row_id]

    def move(self, entity: str, row: dict, status: str, comment: str | None) -> None:
        self.log(entity, row["id"], row["status"], status, comment)
        row.update(
            status=status,
            version=(row["version"] or 0) + 1,
            atualizado_em=self.asked.recebido_em,
        )

    def log(
        self,
        entity: str,
        entity_id: int,
        from_status: str | None,
        to_status: str,
        comment: str | None,
    ) -> None:
        entry = self.insert(
            STATUS_HISTORY,
            entidade=entity,
            entidade_id=entity_id,
            de_status=from_status,
            para_status=to_status,
        )
        entry.update(
            usuario_id=self.asked.usuario_id,
            comentario=comment,
            criado_em=self.asked.recebido_em,
        )
