"""Small DataFrame helpers shared across plans."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from ledgercast.functions.sql import literal


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), parts)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key, ranked by ``order_by``.

    Spark applies the limit in every input partition before the shuffle, so a hot key shuffles only a few rows.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS _place"
    return df.selectExpr("*", row_number).filter(f"_place <= {n}").drop("_place")


def draw(
    df: DataFrame, id_cols: Sequence[str], n: int, seed: int, per: Sequence[str] = ()
) -> DataFrame:
    """Sample ``n`` rows uniformly without replacement, either overall or from each ``per`` group.

    Rows are ranked by a seeded hash of their ``id_cols``, so the sample doesn't depend on row order,
    partitioning or task retries.
    """
    hash_cols = ", ".join([*per, *id_cols])
    hashed = df.selectExpr("*", f"xxhash64({literal(seed)}, {hash_cols}) AS _ticket")
    if per:
        return top_n_per_key(hashed, per, f"_ticket, {hash_cols}", n).drop("_ticket")
    return hashed.orderBy("_ticket", *id_cols).limit(n).drop("_ticket")
