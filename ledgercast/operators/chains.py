"""Order rows into chains by matching each row's entry value to another row's exit value.

Within a group, row B follows another row A when A's ``exit`` is B's ``entry`` and that value is the exit of exactly
one row and the entry of exactly one. These links form paths and cycles, which are ranked by pointer jumping: every row
repeatedly points to its predecessor's predecessor, so a path of n rows takes log2(n) iterations.

A group that fits in one task is ranked in memory. A larger group is split at random rows into short *runs*, which
are ranked with joins. Each run is then contracted to a single row and the much smaller result is ranked recursively,
so the total work stays linear in the row count regardless of path length.
"""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from ledgercast.functions.sql import columns
from ledgercast.operators.frames import union_all
from ledgercast.operators.partitioning import materialize_lookup
from ledgercast.sources.scratch import materialize

ROWS_PER_TASK = 1_000_000
MEAN_RUN_LENGTH = 16
_POSITION_COLUMNS = ("head", "position", "length")

# Ship this module's code with the tasks, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def order_chains(
    df: DataFrame, group_cols: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return each row's ``group_cols``, ``id`` and ``position``, along with its path's ``head`` and ``length``.

    ``df`` must have short, non-null group columns and the bigint columns ``id`` (unique, non-negative), ``entry`` and
    ``exit``. Positions are 1-based. All three result columns are null for rows in a cycle.
    """
    return _RankingLevel(tuple(group_cols), rows_per_task).order(
        df.selectExpr("*", "1L AS steps")
    )


@dataclass(frozen=True)
class _RankingLevel:
    """One recursion level. Each row represents ``steps`` original rows and takes the position of the last one."""

    group: tuple[str, ...]
    rows_per_task: int
    level: int = 0

    def order(self, df: DataFrame) -> DataFrame:
        df = materialize(df.select(*self.group, "id", "entry", "exit", "steps"))
        group_sizes = df.groupBy(*self.group).count()
        row_count, max_size = group_sizes.selectExpr(
            "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
        ).first()
        num_buckets = max(
            df.sparkSession.sparkContext.defaultParallelism * 8,
            math.ceil(row_count / ROWS_PER_TASK),
        )
        if max_size <= self.rows_per_task:
            return _rank_locally(df, self.group, num_buckets)
        large_groups = materialize_lookup(
            group_sizes.filter(f"count > {self.rows_per_task}").drop("count")
        )
        small_df, large_df = (
            df.join(large_groups, list(self.group), how)
            for how in ("left_anti", "left_semi")
        )
        return _rank_locally(small_df, self.group, num_buckets).unionByName(
            self._order_by_runs(large_df)
        )

    def _linked(self, df: DataFrame) -> DataFrame:
        """Add each row's predecessor id (``follows``) and whether it has a successor (``followed``)."""
        links = (
            df.selectExpr(
                *self.group,
                "stack(2, entry, id, NULL, exit, NULL, id) AS (value, later, earlier)",
            )
            .groupBy(*self.group, "value")
            .agg(
                *columns(
                    later="max(later)",
                    earlier="max(earlier)",
                    single="count(later) = 1 AND count(earlier) = 1",
                )
            )
            .filter("single AND later != earlier")
            .selectExpr(
                "stack(2, later, earlier, FALSE, earlier, NULL, TRUE) AS (id, follows, followed)"
            )
        )
        agg_exprs = {name: f"max({name})" for name in (*self.group, "steps", "follows")}
        grouped = df.unionByName(links, allowMissingColumns=True).groupBy("id")
        return grouped.agg(*columns(agg_exprs, followed="bool_or(followed) IS TRUE"))

    def _order_by_runs(self, df: DataFrame) -> DataFrame:
        linked = materialize(self._linked(df))
        is_run_start = f"follows IS NULL OR pmod(xxhash64({self.level}, id), {MEAN_RUN_LENGTH}) = 0"
        run_members = _find_run_starts(linked, is_run_start)
        ends = run_members.groupBy("run").agg(
            *columns(
                span="max(distance)",
                exit="max_by(id, distance)",
                goes_on="max_by(followed, distance)",
            )
        )
        starts = linked.filter(is_run_start).selectExpr(
            *self.group, "id AS run", "follows", "steps AS first_steps"
        )
        # A run whose predecessor is its own last row is a cycle.
        runs = materialize(
            starts.join(ends, "run")
            .filter("NOT follows <=> exit")
            .selectExpr("*", "first_steps + span AS steps")
        )
        ranked_runs = self._place_runs(runs).join(runs.select("run", "span"), "run")
        ranked = run_members.join(ranked_runs, "run").selectExpr(
            "id", "head", "position - span + distance AS position", "length"
        )
        return linked.join(ranked, "id", "left").select(
            *self.group, "id", *_POSITION_COLUMNS
        )

    def _place_runs(self, runs: DataFrame) -> DataFrame:
        """Rank runs that span a whole path directly. Link the rest by their boundary ids and rank them recursively."""
        is_complete = "follows IS NULL AND NOT goes_on"
        complete = runs.filter(is_complete).selectExpr(
            "run", "run AS head", "steps AS position", "steps AS length"
        )
        partial = runs.filter(f"NOT ({is_complete})").selectExpr(
            "*", "run AS id", "coalesce(follows, -1) AS entry"
        )
        ranked = replace(self, level=self.level + 1).order(partial)
        return complete.unionByName(ranked.selectExpr("id AS run", *_POSITION_COLUMNS))


def _find_run_starts(linked: DataFrame, is_run_start: str) -> DataFrame:
    """Return the id of the first row of each row's ``run`` and the ``distance`` from it. Drop cycles with no start.

    A row leaves the loop once it has reached its run's start and no other row points to it, so the working set shrinks.
    Every iteration advances each unfinished run, so if no more rows are resolved, only cycles remain.
    """
    pointers = linked.selectExpr(
        "id",
        "followed",
        f"IF({is_run_start}, id, follows) AS target",
        f"IF({is_run_start}, 0, steps) AS distance",
        f"{is_run_start} AS arrived",
    )
    resolved, prev_pending = [], None
    while (pending := pointers.filter("NOT arrived").count()) not in (0, prev_pending):
        incoming = pointers.filter("NOT arrived").selectExpr(
            "target AS id", "struct(id, followed, distance) AS behind"
        )
        joined = materialize(pointers.join(incoming, "id", "left"))
        resolved.append(joined.filter("arrived AND behind IS NULL").drop("behind"))
        referenced = joined.filter("behind IS NOT NULL")
        jumped = referenced.selectExpr(
            "behind.id",
            "behind.followed",
            "target",
            "behind.distance + distance AS distance",
            "arrived",
        )
        pointers = jumped.unionByName(referenced.filter("arrived").drop("behind"))
        prev_pending = pending
    return union_all([*resolved, pointers.filter("arrived")]).selectExpr(
        "id", "followed", "target AS run", "distance"
    )


def _rank_locally(
    df: DataFrame, group_cols: Sequence[str], num_buckets: int
) -> DataFrame:
    """Rank groups in memory. Most have only a row or two, so they are hashed into buckets and ranked in batches."""
    keys = [*group_cols, "id"]
    schema = StructType(
        [
            *(df.schema[name] for name in keys),
            *(StructField(name, LongType()) for name in _POSITION_COLUMNS),
        ]
    )

    def rank_bucket(bucket: pa.Table) -> pa.Table:
        ids, entries, exits, steps = (
            bucket[name].to_numpy() for name in ("id", "entry", "exit", "steps")
        )
        groups = _factorize_keys(
            *(bucket[name].combine_chunks() for name in group_cols)
        )
        head, position, in_cycle = _rank_by_pointer_jumping(
            _find_predecessors(groups, entries, exits),
            steps,
            int(np.bincount(groups).max()),
        )
        results = (ids[head], position, np.bincount(head, steps).astype(np.int64)[head])
        return pa.table(
            [
                *bucket.select(keys),
                *(pa.array(values, mask=in_cycle) for values in results),
            ],
            schema.names,
        )

    bucketed = df.selectExpr(
        "*", f"pmod(xxhash64({', '.join(group_cols)}), {num_buckets}) AS _bundle"
    )
    return bucketed.groupBy("_bundle").applyInArrow(rank_bucket, schema)


def _factorize_keys(*keys: np.ndarray | pa.Array) -> np.ndarray:
    """Encode each distinct combination of keys as a zero-based integer."""

    def encode(values: np.ndarray | pa.Array) -> np.ndarray:
        return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)

    return reduce(
        lambda acc, codes: encode(acc * len(codes) + codes), map(encode, keys)
    )


def _find_predecessors(
    groups: np.ndarray, entries: np.ndarray, exits: np.ndarray
) -> np.ndarray:
    """Return the index of each row's predecessor, or its own index if it has none."""
    indices = np.arange(len(groups))
    entries, exits = np.split(
        _factorize_keys(np.tile(groups, 2), np.concatenate([entries, exits])), 2
    )
    max_codes = 2 * len(indices)
    is_link = (np.bincount(entries, minlength=max_codes) == 1) & (
        np.bincount(exits, minlength=max_codes) == 1
    )
    index_by_exit = np.zeros(max_codes, dtype=np.int64)
    index_by_exit[exits] = indices
    return np.where(is_link[entries], index_by_exit[entries], indices)


def _rank_by_pointer_jumping(
    pointers: np.ndarray, steps: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Given predecessor indices, return each row's head index, its position, and whether it is in a cycle."""
    is_head = pointers == np.arange(len(pointers))
    distance = np.where(is_head, 0, steps)
    for _ in range(max_length.bit_length()):
        distance = distance + distance[pointers]
        pointers = pointers[pointers]
    return pointers, distance + steps[pointers], ~is_head[pointers]
