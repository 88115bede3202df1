"""Data quality checks that the silver layer must pass before it is published."""

from ledgercast.operators import rules
from ledgercast.plans.silver.layouts import IS_OWNER
from ledgercast.plans.silver.tables import Tables

# (child, parent): the child's <parent>_id must reference an existing key in the parent table.
FOREIGN_KEYS = (
    ("account", "district"),
    ("client", "district"),
    ("client", "account"),
    ("order", "account"),
    ("trans", "account"),
)


def check_silver(silver: Tables) -> rules.Report:
    """Check key uniqueness and referential integrity, that each account has one owner, and that only owners hold cards."""
    single_owner_df = (
        silver["client"]
        .filter(IS_OWNER)
        .groupBy("account_id")
        .count()
        .filter("count = 1")
    )
    return rules.evaluate(
        [
            *(
                rules.unusable_keys(
                    f"key_{name}", silver[name], f"{name}_id", large=name == "trans"
                )
                for name in silver
            ),
            *(
                rules.orphans(
                    f"{child}_{parent}", silver[child], silver[parent], f"{parent}_id"
                )
                for child, parent in FOREIGN_KEYS
            ),
            rules.orphans(
                "one_owner", silver["account"], single_owner_df, "account_id"
            ),
            rules.rows_where(
                silver["client"],
                {"card_owner": f"card_id IS NOT NULL AND NOT {IS_OWNER}"},
            ),
        ]
    )
