"""Cleaning specs for the raw tables: primary keys, column types, code mappings and output column names."""

from ledgercast.functions import text
from ledgercast.operators.cleaning import (
    Field,
    TableSpec,
    code_field,
    date,
    id_field,
    number,
    optional_text_field,
    verbatim_field,
)

# Mappings from the bank's Czech codes to user-facing Portuguese labels.
STATEMENT_FREQUENCIES = {
    "POPLATEK MESICNE": "MENSAL",
    "POPLATEK TYDNE": "SEMANAL",
    "POPLATEK PO OBRATU": "POR_TRANSACAO",
}
CLIENT_ROLES = {"OWNER": "TITULAR", "DISPONENT": "DEPENDENTE"}
TRANSACTION_TYPES = {"PRIJEM": "CREDITO", "VYDAJ": "DEBITO", "VYBER": "SAQUE"}
OPERATIONS = {
    "VYBER KARTOU": "SAQUE_CARTAO",
    "VKLAD": "DEPOSITO_DINHEIRO",
    "PREVOD Z UCTU": "TRANSFERENCIA_RECEBIDA",
    "VYBER": "SAQUE_DINHEIRO",
    "PREVOD NA UCET": "TRANSFERENCIA_ENVIADA",
}
PURPOSES = {
    "POJISTNE": "SEGURO",
    "SLUZBY": "TARIFA_EXTRATO",
    "UROK": "JUROS",
    "SANKC. UROK": "JUROS_PENALIDADE",
    "SIPO": "PAGAMENTO_DOMESTICO",
    "DUCHOD": "PENSAO",
    "UVER": "PAGAMENTO_EMPRESTIMO",
    "LEASING": "LEASING",
}

IS_OWNER = "relationship_type <=> 'TITULAR'"
IS_DEPENDENT = "relationship_type <=> 'DEPENDENTE'"
IS_CREDIT = "type = 'CREDITO'"

LAYOUTS = {
    "account": TableSpec(
        "account_id",
        (
            verbatim_field("district_id"),
            code_field("frequency", STATEMENT_FREQUENCIES, required=True),
            date("date"),
        ),
    ),
    "card": TableSpec(
        "card_id",
        (
            verbatim_field("disp_id"),
            verbatim_field("type", "card_type"),
            date("issued", "card_issued"),
        ),
    ),
    "client": TableSpec(
        "client_id",
        (
            verbatim_field("district_id"),
            Field("birth_number", "gender", text.gender("birth_number")),
            date("birth_number", "birth_date", parser=text.birth_date),
        ),
    ),
    "disp": TableSpec(
        "disp_id",
        (
            verbatim_field("client_id"),
            verbatim_field("account_id"),
            code_field("type", CLIENT_ROLES, "relationship_type"),
        ),
    ),
    "district": TableSpec(
        "a1",
        (
            verbatim_field("a2", "district_name"),
            verbatim_field("a3", "region"),
            number("a4", "population", whole=True),
            number("a5", "municipalities_under_499", whole=True),
            number("a6", "municipalities_500_1999", whole=True),
            number("a7", "municipalities_2000_9999", whole=True),
            number("a8", "municipalities_over_10000", whole=True),
            number("a9", "cities", whole=True),
            number("a10", "urban_population_ratio"),
            number("a11", "average_salary", whole=True),
            number("a12", "unemployment_rate_1995"),
            number("a13", "unemployment_rate_1996"),
            number("a14", "entrepreneurs_per_1000", whole=True),
            number("a15", "crimes_1995", whole=True),
            number("a16", "crimes_1996", whole=True),
        ),
    ),
    "loan": TableSpec(
        "loan_id",
        (
            verbatim_field("account_id"),
            date("date", "loan_date"),
            number("amount", "loan_amount"),
            number("duration", "loan_duration", whole=True),
            number("payments", "loan_payments"),
            verbatim_field("status", "loan_status"),
        ),
    ),
    "order": TableSpec(
        "order_id",
        (
            verbatim_field("account_id"),
            verbatim_field("bank_to"),
            verbatim_field("account_to"),
            number("amount"),
            code_field("k_symbol", PURPOSES),
        ),
    ),
    "trans": TableSpec(
        "trans_id",
        (
            id_field("account_id"),
            date("date"),
            code_field("type", TRANSACTION_TYPES, required=True),
            code_field("operation", OPERATIONS),
            number("amount", required=True),
            number("balance", required=True),
            code_field("k_symbol", PURPOSES),
            optional_text_field("bank"),
            optional_text_field("account"),
        ),
    ),
}
