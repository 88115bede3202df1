"""Build the static account table."""

from pyspark.sql import DataFrame

from ledgercast.functions.numbers import safe_divide
from ledgercast.functions.sql import columns
from ledgercast.plans.silver.layouts import IS_DEPENDENT, IS_OWNER
from ledgercast.sources.schemas import GOLD_SCHEMAS

# SQL expressions for renamed or derived gold columns. All other columns pass through from silver.
DERIVED_COLUMNS = {
    "account_open_date": "date",
    "account_frequency": "frequency",
    "district_region": "region",
    "district_population": "population",
    "district_urban_ratio": "urban_population_ratio",
    "district_average_salary": "average_salary",
    "district_unemployment_1995": "unemployment_rate_1995",
    "district_unemployment_1996": "unemployment_rate_1996",
    "district_entrepreneurs_per_1000": "entrepreneurs_per_1000",
    "district_crimes_1995": "crimes_1995",
    "district_crimes_1996": "crimes_1996",
    "owner_client_id": "owner.client_id",
    "owner_gender": "owner.gender",
    "owner_birth_date": "owner.birth_date",
    "owner_district_id": "owner.district_id",
    "dependent_count": "coalesce(dependents, 0)",
    "has_card": "owner.card_id IS NOT NULL",
    "card_type": "owner.card_type",
    "card_issued_date": "owner.card_issued",
    "has_loan": "loan_id IS NOT NULL",
    "loan_payment_ratio": safe_divide("loan_payments", "loan_amount"),
}


def build_account_table(
    accounts: DataFrame, clients: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return one row per silver account with its owner, dependent count, district statistics, card and loan.

    Accounts without exactly one owner are retained with null owner and card attributes.
    """
    client_struct = "struct(client_id, gender, birth_date, district_id, card_id, card_type, card_issued)"
    account_holders = clients.groupBy("account_id").agg(
        *columns(
            owner=f"IF(count_if({IS_OWNER}) = 1, max(IF({IS_OWNER}, {client_struct}, NULL)), NULL)",
            dependents=f"count_if({IS_DEPENDENT})",
        )
    )
    joined_df = accounts.join(account_holders, "account_id", "left").join(
        districts, "district_id", "left"
    )
    return joined_df.selectExpr(
        *(
            f"{DERIVED_COLUMNS.get(name, name)} AS {name}"
            for name in GOLD_SCHEMAS["account"]
        )
    )
