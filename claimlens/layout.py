"""Fixed layout of the payment-queue register: page size, labels and column mapping.

The register site shows labels in Portuguese. These values must equal what the
site prints, so they are stated here verbatim, in the order the site uses them.
"""

from __future__ import annotations

# Rows per list page of the register.
PAGE_SIZE = 15

# Sentence the site shows instead of a grid when a debtor's list is closed.
UNAVAILABLE_NOTICE = "Ordem Cronológica de Pagamento não disponível nesta consulta!"

# Marker that starts the legal disclaimer at the end of a detail panel.
DETAIL_CUT_MARKER = "=== Observação Importante ==="

# Text of the single grid cell the site shows for an empty list.
EMPTY_LIST_MESSAGE = "Nenhum registro encontrado."

# Lines of the page text that precede the debtor name in the text-block fallback.
DEBTOR_TEXT_LABEL = "ente devedor:"

# Detail-panel labels, in the order they are tried, each with the field name it
# yields. Two labels have no colon; a line that merely starts with them still
# matches the first rule, so they never yield "Sim".
DETAIL_LABELS: tuple[tuple[str, str], ...] = (
    ("Credor Principal:", "Credor Principal"),
    ("Número e Natureza do Precatório:", "Número e Natureza do Precatório"),
    ("Ano de Vencimento:", "Ano de Vencimento"),
    ("Processo Eproc 2ª Instância nº:", "Processo Eproc 2ª Instância"),
    ("Situação:", "Situação"),
    ("Valor de formação do Precatório (Valor de Face):", "Valor de Face"),
    ("Data da última atualização do Valor de Face (Data de Liquidação):", "Data de Liquidação"),
    ("Protocolo (Data/Hora):", "Protocolo (Data/Hora)"),
    ("Protocolo (Número/Ano):", "Protocolo (Número/Ano)"),
    ("Processo de Execução nº:", "Processo de Execução"),
    ("Processo SEI nº:", "Processo SEI"),
    ("Origem:", "Origem"),
    ("Ação:", "Ação"),
    ("Ordem Cronológica", "Ordem Cronológica"),
    ("Ordem Aberto/Suspenso?", "Ordem Aberto/Suspenso"),
)

# Grid header labels and the ledger column each one fills. "N° SEI" uses the
# degree sign (U+00B0); "Nº Eproc 2G" uses the ordinal sign (U+00BA).
GRID_COLUMNS: tuple[tuple[str, str], ...] = (
    ("Precatório Nº", "claim_no"),
    ("Venc.", "due"),
    ("Natureza", "nature"),
    ("N° SEI", "sei_no"),
    ("Nº Eproc 2G", "eproc_no"),
    ("Credor (Principal)", "creditor"),
    ("Protocolo", "protocol"),
    ("Situação", "claim_status"),
    ("Nº Processo Execução", "enforcement_no"),
)

# Prefix given to every field that comes from a row's expandable subtable.
SUBTABLE_PREFIX = "Subtabela - "

# Subtable keys (without the prefix) and the ledger column each one fills.
SUBTABLE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("1 Ordem Cronológica:", "sub_queue_rank"),
    ("2 Ordem Aberto/Suspenso:", "sub_open_rank"),
    ("Valor de formação do Precatório (Valor de Face):", "sub_face_value"),
    ("Processo de Execução nº:", "sub_enforcement_case"),
    ("Processo SEI nº:", "sub_sei_case"),
    ("Processo Eproc 2ª Instância nº:", "sub_eproc_case"),
    ("Origem:", "sub_origin"),
    ("Ação:", "sub_action"),
    ("Liquidação:", "sub_settlement"),
    ("Protocolo (Data/Hora):", "sub_protocol_time"),
    ("Protocolo (Número/Ano):", "sub_protocol_ref"),
)

# Detail fields (as parsed) and the ledger column each one fills. "Situação"
# is handled apart: it overwrites the grid's claim_status, even when blank.
DETAIL_COLUMNS: tuple[tuple[str, str], ...] = (
    ("Credor Principal", "principal_creditor"),
    ("Número e Natureza do Precatório", "claim_no_and_nature"),
    ("Ano de Vencimento", "due_year"),
    ("Processo Eproc 2ª Instância", "eproc_case"),
    ("Valor de Face", "face_value"),
    ("Data de Liquidação", "settlement_date"),
    ("Protocolo (Data/Hora)", "protocol_time"),
    ("Protocolo (Número/Ano)", "protocol_ref"),
    ("Processo de Execução", "enforcement_case"),
    ("Processo SEI", "sei_case"),
    ("Origem", "origin"),
    ("Ação", "action"),
)

STATUS_FIELD = "Situação"

# Subtable row key the chronological queue rank is read from.
QUEUE_RANK_KEY = SUBTABLE_PREFIX + "1 Ordem Cronológica:"

# Audit sentinels for a missing SEI number or protocol.
NO_SEI = "SEM_SEI"
NO_PROTOCOL = "SEM_PROTOCOLO"

# Placeholder written for a profile value the page did not show.
PROFILE_PLACEHOLDER = "N/A"

# Queue statuses of the control table.
STATUS_PENDING = "pendente"
STATUS_PROCESSING = "processando"
STATUS_DONE = "processada"
STATUS_FAILED = "erro"
