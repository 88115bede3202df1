"""Bronze-to-silver transformations.

These functions operate on *validated tables*: for each raw table, one row per key with its typed values and a
rejection ``reason`` that is null for valid rows. Cleaning, joins and integrity checks only ever add rejection reasons,
so every raw row ends up either in silver or in quarantine.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgercast.functions.sql import columns, literal
from ledgercast.operators.cleaning import (
    get_valid_rows,
    validate_rows,
    mark_rejected,
    get_rejected_rows,
)
from ledgercast.operators.frames import union_all
from ledgercast.plans.silver.layouts import IS_OWNER, LAYOUTS
from ledgercast.sources.schemas import SILVER_SCHEMAS

type Tables = Mapping[str, DataFrame]

# The raw tables that each silver table is built from.
SOURCE_TABLES = {
    "district": ("district",),
    "account": ("account", "loan"),
    "client": ("client", "disp", "card"),
    "order": ("order",),
    "trans": ("trans",),
}


def _deduplicate_with_count(df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Aggregate to one row per key with its original row count, so duplicate keys cannot fan out a join."""
    aggregations = {name: f"max({name})" for name in df.columns if name != key}
    return df.groupBy(key).agg(*columns({**aggregations, count_col: "count(*)"}))


def join_loans(accounts: DataFrame, loans: DataFrame) -> DataFrame:
    """Join validated accounts to their loans, rejecting accounts with more than one loan."""
    joined = accounts.join(
        _deduplicate_with_count(get_valid_rows(loans), "account_id", "loans"),
        "account_id",
        "left",
    )
    return mark_rejected(joined, {"several_loans": "loans > 1"})


def join_links_and_cards(
    clients: DataFrame, links: DataFrame, cards: DataFrame
) -> DataFrame:
    """Join validated clients to account links and cards, rejecting those with no link or multiple links or cards."""
    links_with_cards = get_valid_rows(links).join(
        _deduplicate_with_count(get_valid_rows(cards), "disp_id", "cards"),
        "disp_id",
        "left",
    )
    joined = clients.join(
        _deduplicate_with_count(links_with_cards, "client_id", "links"),
        "client_id",
        "left",
    )
    return mark_rejected(
        joined,
        {
            "no_link": "links IS NULL",
            "several_links": "links > 1",
            "several_cards": "cards > 1",
        },
    )


def validate_tables(bronze: Tables) -> dict[str, DataFrame]:
    """Validate the given bronze tables, and join accounts and clients to their related tables."""
    validated = {
        name: validate_rows(df, LAYOUTS[name], large=name == "trans")
        for name, df in bronze.items()
    }
    if "district" in validated:
        validated["district"] = validated["district"].selectExpr(
            "*", "a1 AS district_id"
        )
    if "account" in validated:
        validated["account"] = join_loans(validated["account"], validated["loan"])
    if "client" in validated:
        validated["client"] = join_links_and_cards(
            validated["client"], validated["disp"], validated["card"]
        )
    return validated


def build_silver_tables(validated: Tables) -> dict[str, DataFrame]:
    """Return the valid rows of each table, projected to its silver schema."""
    return {
        name: get_valid_rows(validated[name]).selectExpr(*SILVER_SCHEMAS[name])
        for name in SILVER_SCHEMAS
        if name in validated
    }


def build_quarantine(bronze: Tables, validated: Tables) -> DataFrame:
    """Return each distinct raw row excluded from silver, with its ``table_name`` and rejection reason."""
    results = dict(validated)
    for target in SOURCE_TABLES.keys() & validated.keys():
        for child in SOURCE_TABLES[target][1:]:
            key = LAYOUTS[child].key
            used_keys = get_valid_rows(validated[target]).selectExpr(
                key, "TRUE AS used"
            )
            results[child] = mark_rejected(
                validated[child].join(used_keys, key, "left"),
                {f"no_accepted_{target}": "used IS NULL"},
            )
    return union_all(
        get_rejected_rows(bronze[name], df, LAYOUTS[name]).selectExpr(
            f"{literal(name)} AS table_name", "*"
        )
        for name, df in results.items()
    )


def get_valid_account_ids(silver: Tables) -> DataFrame:
    """Return the IDs of accounts with exactly one owner, no other cardholder, and known account and client districts."""
    districts = silver["district"].selectExpr("district_id", "TRUE AS known_district")
    is_valid_client = f"known_district IS NOT NULL AND (card_id IS NULL OR {IS_OWNER})"
    account_checks = (
        silver["client"]
        .join(districts, "district_id", "left")
        .groupBy("account_id")
        .agg(
            *columns(sound=f"count_if({IS_OWNER}) = 1 AND bool_and({is_valid_client})")
        )
    )
    return (
        silver["account"]
        .join(districts, "district_id", "left_semi")
        .join(account_checks.filter("sound"), "account_id", "left_semi")
        .select("account_id")
    )


def reject_invalid_account_rows(
    validated: DataFrame, valid_account_ids: DataFrame
) -> DataFrame:
    """Reject rows whose ``account_id`` is not in ``valid_account_ids``."""
    joined = validated.join(
        valid_account_ids.selectExpr("account_id", "TRUE AS sound"),
        "account_id",
        "left",
    )
    return mark_rejected(joined, {"held_back": "sound IS NULL"}).drop("sound")
