"""Order-dependent computations over groups of any size.

A regular window function sends a whole group to one task. Here each group is split into consecutive *blocks* that are
processed independently, and a summary table with one row per block carries state across block boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ledgercast.functions.sql import columns, posexplode_columns, literal_at_index
from ledgercast.sources.scratch import materialize

SKETCH_ERROR = 0.001


def _over_clause(keys: Sequence[str], order_by: Sequence[str], frame: str = "") -> str:
    partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition} ORDER BY {', '.join(order_by)} {frame})"


def _assign_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], block: str | None
) -> DataFrame:
    """Add ``_block``. Sampled range boundaries are nondeterministic, so those blocks are materialized before use."""
    if block is not None:
        return df.selectExpr("*", f"{block} AS _block")
    return materialize(
        df.repartitionByRange(*keys, *order_by).selectExpr(
            "*", "spark_partition_id() AS _block"
        )
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
    block: str | None = None,
) -> DataFrame:
    """Add a per-key cumulative sum, including the current row, for each ``name: expression`` in ``totals``.

    ``order_by`` must be unique within a key. ``block`` is an expression that is non-decreasing in that order, such as
    a time bucket. If it is omitted, Spark range-partitions the rows into evenly sized blocks based on a sample.
    """
    with_blocks = _assign_blocks(df, keys, order_by, block)
    block_keys = [*keys, "_block"]
    preceding_window = _over_clause(
        keys, ["_block"], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    offsets = (
        with_blocks.groupBy(*block_keys)
        .agg(*columns({name: f"sum({expr})" for name, expr in totals.items()}))
        .selectExpr(
            *block_keys,
            *(
                f"coalesce(sum({name}) {preceding_window}, 0) AS _{name}"
                for name in totals
            ),
        )
    )
    running_window = _over_clause(block_keys, order_by, "ROWS UNBOUNDED PRECEDING")
    return with_blocks.join(offsets, block_keys).selectExpr(
        *df.columns,
        *(
            f"_{name} + sum({expr}) {running_window} AS {name}"
            for name, expr in totals.items()
        ),
    )


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    block: str | None = None,
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the per-key lag and lead of ``order_by`` and ``value_cols``.

    They are null on a key's first and last row respectively. See ``running_totals`` for ``order_by`` and ``block``.
    """
    packed = df.selectExpr(
        "*", f"struct({', '.join([*order_by, *value_cols])}) AS _row"
    )
    with_blocks = _assign_blocks(packed, keys, order_by, block)
    block_keys = [*keys, "_block"]
    block_window = _over_clause(keys, ["_block"])
    row_window = _over_clause(block_keys, order_by)
    boundaries = (
        with_blocks.groupBy(*block_keys)
        .agg(*columns(_first="min(_row)", _last="max(_row)"))
        .selectExpr(
            *block_keys,
            f"lag(_last) {block_window} AS _before",
            f"lead(_first) {block_window} AS _after",
        )
    )
    return with_blocks.join(boundaries, block_keys).selectExpr(
        *df.columns,
        f"coalesce(lag(_row) {row_window}, _before) AS previous",
        f"coalesce(lead(_row) {row_window}, _after) AS next",
    )


def assign_episode_ids(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: str | None = None,
) -> DataFrame:
    """Add an ``episode`` id shared by consecutive rows where ``holds`` is true and the row that ends the run.

    The id is the number of earlier rows with the same key where ``holds`` is false.
    """
    with_breaks = running_totals(
        df, keys, order_by, {"breaks": "int(NOT holds)"}, block
    )
    return with_breaks.selectExpr(
        "* EXCEPT (breaks)", "breaks - int(NOT holds) AS episode"
    )


def exact_quantiles(
    df: DataFrame, col_names: Sequence[str], probability: float
) -> dict[str, float]:
    """Return the quantile of each column with n > 0 non-null values, interpolated at rank ``probability * (n - 1)``.

    Spark's exact percentile collects every distinct value in one task. Here an approximate sketch bounds the quantile
    first. Values outside the bounds collapse to one row per side, so only the few within them need ranking.
    """
    numeric_df = df.select(*columns({name: f"double({name})" for name in col_names}))
    bound_probabilities = [
        max(probability - 3 * SKETCH_ERROR, 0.0),
        min(probability + 3 * SKETCH_ERROR, 1.0),
    ]
    bounds = numeric_df.approxQuantile(
        list(col_names), bound_probabilities, SKETCH_ERROR
    )
    counts = numeric_df.selectExpr(*(f"count({name})" for name in col_names)).first()
    low, high = (
        literal_at_index((pair[i] if pair else None for pair in bounds), "place")
        for i in (0, 1)
    )
    target_rank = literal_at_index(
        (probability * (count - 1) for count in counts), "place"
    )
    candidates = (
        numeric_df.selectExpr(posexplode_columns(col_names))
        .filter("value IS NOT NULL")
        .select("*", *columns(low=low, high=high, wanted=target_rank))
        .selectExpr(
            "*",
            "int(value > high) - int(value < low) AS side",
            "greatest(low, least(value, high)) AS clamped",
        )
        .groupBy("place", "wanted", "side", "clamped")
        .agg(*columns(copies="count(*)", value="IF(side < 0, max(value), min(value))"))
    )
    lower, upper = (
        f"min(value) FILTER (WHERE reached > {round_fn}(wanted))"
        for round_fn in ("floor", "ceil")
    )
    quantiles = (
        running_totals(candidates, ["place"], ["value"], {"reached": "copies"})
        .groupBy("place", "wanted")
        .agg(
            *columns(
                quantile=f"{lower} + ({upper} - {lower}) * (wanted - floor(wanted))"
            )
        )
    )
    return {col_names[row.place]: row.quantile for row in quantiles.collect()}
