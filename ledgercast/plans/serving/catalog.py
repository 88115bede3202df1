"""Account and month catalogs, paginated account search and random account sampling."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from ledgercast.functions.calendar import month_label, month_end_offset
from ledgercast.functions.ids import id_order
from ledgercast.functions.sql import columns, literal, stack
from ledgercast.operators.frames import draw
from ledgercast.operators.ordered import running_totals
from ledgercast.operators.partitioning import materialize_lookup
from ledgercast.plans.datasets.periods import Split, count_rows_by_month
from ledgercast.sources.scratch import materialize

# Maps each catalog column to its source column in the gold account table.
ATTRIBUTES = {
    "district_name": "district_name",
    "region": "district_region",
    "owner_gender": "owner_gender",
    "frequency": "account_frequency",
    "has_loan": "has_loan",
    "has_card": "has_card",
    "dependent_count": "dependent_count",
}


@dataclass(frozen=True)
class AccountSearch:
    """A paginated search for account ids containing ``text``, optionally limited to those with a label in ``month``."""

    text: str = ""
    month: date | None = None
    offset: int = 0
    page_size: int = 30

    @property
    def condition(self) -> str:
        """The SQL predicate for this search. An account's labelled months are contiguous, so a range check suffices."""
        month_filter = (
            f"last_day({literal(self.month)}) BETWEEN first_month AND last_month"
            if self.month
            else "TRUE"
        )
        return f"contains(account_id, {literal(self.text)}) AND {month_filter}"


def build_account_entries(accounts_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return every account in gold or the labels, with its attributes and its first and last labelled month."""
    label_ranges_df = labels_df.groupBy("account_id").agg(
        *columns(first_month="min(event_timestamp)", last_month="max(event_timestamp)")
    )
    return accounts_df.select("account_id", *columns(ATTRIBUTES)).join(
        label_ranges_df, "account_id", "full"
    )


def look_up(requests_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Left join each request to its account's catalog entry and add a ``found`` flag."""
    lookup_df = materialize(entries_df.selectExpr("TRUE AS found", "*"))
    cols = [name for name in entries_df.columns if name != "account_id"]
    return requests_df.join(lookup_df, "account_id", "left").selectExpr(
        *requests_df.columns, "found <=> TRUE AS found", *cols
    )


def add_account_positions(entries_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Add each account's ``position`` in numeric id order, avoiding a single-partition sort."""
    keyed_df = entries_df.selectExpr("*", f"{id_order('account_id')} AS id_order")
    ranked_df = running_totals(keyed_df, per, ["id_order"], {"position": "1"})
    return ranked_df.selectExpr(
        "account_id", "position", "* EXCEPT (account_id, position, id_order)"
    )


def paginate_searches(
    entries_df: DataFrame, searches: Sequence[AccountSearch]
) -> DataFrame:
    """Return one page per search, with a 1-based ``search_no``, each hit's ``position`` and the ``total`` hit count."""
    search_exprs = [
        (*map(literal, (search_no, search.offset, search.page_size)), search.condition)
        for search_no, search in enumerate(searches, 1)
    ]
    hits_df = entries_df.selectExpr(
        "*", stack(search_exprs, "search_no", "skipped", "page_size", "is_hit")
    ).filter("is_hit")
    ranked_df = add_account_positions(hits_df, per=["search_no"])
    totals_df = ranked_df.groupBy("search_no").agg(*columns(total="count(*)"))
    page_df = ranked_df.filter("position - skipped BETWEEN 1 AND page_size")
    return page_df.join(totals_df, "search_no").selectExpr(
        "search_no", "position", "total", *entries_df.columns
    )


def build_month_entries(
    labels_df: DataFrame, entries_df: DataFrame, split: Split
) -> DataFrame:
    """Return an entry for the latest features at position 1, followed by the labelled months, newest first."""
    labelled_months_df = count_rows_by_month(labels_df).selectExpr(
        "1L + row_number() OVER (ORDER BY event_timestamp DESC) AS position",
        "event_timestamp AS reference_month",
        f"{month_label('event_timestamp')} AS label",
        f"{split.name_of()} AS split",
        "TRUE AS has_actual",
        "row_count AS n_accounts",
    )
    latest_month = month_label(month_end_offset(literal(split.test.months[-1]), 1))
    latest_df = entries_df.agg(
        *columns(
            position="1L",
            label=f"concat('Mais recente (', {latest_month}, ')')",
            has_actual="FALSE",
        ),
        *columns(n_accounts="count(*)"),
    )
    return labelled_months_df.unionByName(latest_df, allowMissingColumns=True)


def sample_accounts(labels_df: DataFrame, size: int = 5, seed: int = 42) -> DataFrame:
    """Return a reproducible sample of each month's accounts, with the pool size and each account's rank in the pool.

    Ranks are computed by counting the accounts up to and including the sampled one, which avoids sorting the pools.
    """
    pools_df = labels_df.selectExpr(
        "event_timestamp", "account_id", f"{id_order('account_id')} AS id_order"
    )
    sample_df = materialize_lookup(
        draw(pools_df, ["account_id"], size, seed, per=["event_timestamp"])
    )
    return (
        pools_df.selectExpr("event_timestamp", "id_order AS member_order")
        .join(sample_df, "event_timestamp")
        .groupBy("event_timestamp", "account_id")
        .agg(
            *columns(
                pool_size="count(*)", pool_position="count_if(member_order <= id_order)"
            )
        )
    )


def build_sample_responses(
    requests_df: DataFrame, entries_df: DataFrame, size: int = 5
) -> DataFrame:
    """Sample ``size`` distinct entries per request from its ``month``'s accounts, or all accounts if ``month`` is null.

    Each pool is ranked once. Positions are sampled with Floyd's algorithm, seeded by the request id, and used as join
    keys, so a request is never joined to an entire pool.
    """
    global_pool = literal(date.max)
    keyed_df = materialize(
        requests_df.selectExpr("request_id", f"coalesce(month, {global_pool}) AS pool")
    )
    months_expr = "transform(sequence(trunc(first_month, 'month'), last_month, INTERVAL 1 MONTH), day -> last_day(day))"
    entries_df = materialize(entries_df)
    pools_expr = f"array_append(coalesce({months_expr}, array()), {global_pool})"
    memberships_df = entries_df.selectExpr(
        "account_id", f"explode({pools_expr}) AS pool"
    )
    eligible_df = materialize(
        memberships_df.join(
            materialize_lookup(keyed_df.select("pool").distinct()), "pool"
        )
    )
    pools_df = materialize(
        add_account_positions(eligible_df, per=["pool"]).withColumnRenamed(
            "position", "pool_position"
        )
    )
    candidate_expr = "pmod(xxhash64(request_id, top), top) + 1"
    positions_expr = f"""sort_array(aggregate(
        sequence(greatest(pool_size - {size - 1}, 1), pool_size), CAST(array() AS array<bigint>),
        (taken, top) -> array_append(taken, IF(array_contains(taken, {candidate_expr}), top, {candidate_expr}))
    ))"""
    return (
        keyed_df.join(
            materialize_lookup(
                pools_df.groupBy("pool").agg(*columns(pool_size="count(*)"))
            ),
            "pool",
        )
        .selectExpr("*", f"posexplode({positions_expr}) AS (place, pool_position)")
        .join(pools_df, ["pool", "pool_position"])
        .join(entries_df, "account_id")
        .selectExpr(
            "request_id",
            "bigint(place + 1) AS position",
            "pool_size",
            "pool_position",
            *entries_df.columns,
        )
    )
