"""Test the generic operators against brute-force reference implementations in plain Python."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, groupby

import numpy as np
import pytest

from ledgercast.functions.sql import literal
from ledgercast.operators.chains import order_chains
from ledgercast.operators.cooldown import apply_cooldown
from ledgercast.operators.frames import draw
from ledgercast.operators.ordered import (
    exact_quantiles,
    running_totals,
    with_neighbours,
)
from ledgercast.operators.timeline import (
    gaps,
    histogram_quantile,
    sliding_window_totals,
)
from tests.builders import make_timestamp, make_df
from tests.compare import assert_rows


@pytest.fixture
def generator():
    return random.Random(7)


@pytest.mark.parametrize("block", [None, "place DIV 7"])
def test_ordered_operators_handle_block_boundaries(spark, generator, block):
    sizes = {"hot": 80, "cold": 3, "single": 1}
    rows = sorted(
        (key, position, position % 5)
        for key in sizes
        for position in generator.sample(range(200), sizes[key])
    )
    df = make_df(
        spark,
        "key string, place bigint, value bigint",
        generator.sample(rows, len(rows)),
    )
    expected_totals, expected_neighbours = [], []
    for group in (list(group) for _, group in groupby(rows, key=lambda row: row[0])):
        positions = [None, *(row[1] for row in group), None]
        expected_totals += [
            (*row, total)
            for row, total in zip(group, accumulate(row[2] for row in group))
        ]
        expected_neighbours += [
            (*row, before, after)
            for row, before, after in zip(group, positions, positions[2:])
        ]

    assert_rows(
        running_totals(df, ["key"], ["place"], {"total": "value"}, block),
        expected_totals,
    )
    neighbours_df = with_neighbours(df, ["key"], ["place"], ["value"], block)
    assert_rows(
        neighbours_df.select(*df.columns, "previous.place", "next.place"),
        expected_neighbours,
    )


@pytest.mark.parametrize("share", [0.5, 0.99])
def test_quantiles_are_exact(spark, generator, share):
    samples = {
        "spread": [generator.lognormvariate(0, 3) for _ in range(20_000)],
        "tied": [0.0] * 10_000 + [1.0] * 10_000,
        "sparse": [1.0, 5.0],
        "lone": [3.0],
    }
    rows = [
        {name: values[i] for name, values in samples.items() if i < len(values)}
        for i in range(20_000)
    ]
    df = make_df(spark, dict.fromkeys([*samples, "absent"], "double"), rows)
    expected = {name: np.quantile(values, share) for name, values in samples.items()}
    assert exact_quantiles(df, df.columns, share) == pytest.approx(expected, rel=1e-12)


def walk_chains(rows):
    entry_counts, exit_counts = (
        Counter((row[0], row[col_index]) for row in rows) for col_index in (2, 3)
    )
    successors = {
        first: second
        for first in rows
        for second in rows
        if first != second and (link := (first[0], first[3])) == (second[0], second[2])
        if entry_counts[link] == exit_counts[link] == 1
    }
    chain_positions = dict.fromkeys(rows, (None, None, None))
    for head in set(rows) - set(successors.values()):
        path = [head]
        while path[-1] in successors:
            path.append(successors[path[-1]])
        chain_positions |= {
            row: (head[1], position, len(path)) for position, row in enumerate(path, 1)
        }
    return [
        (*row[:2], *chain_position) for row, chain_position in chain_positions.items()
    ]


@pytest.mark.parametrize(
    "rows_per_task", [1000, 20, 3], ids=["in tasks", "by runs", "by runs of runs"]
)
def test_orders_chains_of_any_length(spark, generator, rows_per_task):
    edges = [("long", value, value + 1) for value in range(150)]
    edges += [("rings", value, (value + 1) % 16) for value in range(16)] + [
        ("rings", 50, 51),
        ("rings", 51, 50),
    ]
    edges += [("circle", value, (value + 1) % 90) for value in range(90)]
    edges += [
        ("rings", 60, 60),
        ("rings", 70, 71),
        ("short", 1, 2),
        ("short", 2, 3),
        ("still", 4, 4),
    ]
    edges += [
        ("tangled", generator.randrange(60), generator.randrange(60)) for _ in range(50)
    ]
    rows = [
        (group, id_, *endpoints)
        for id_, (group, *endpoints) in zip(
            generator.sample(range(10**18), len(edges)), edges
        )
    ]
    df = make_df(spark, "day string, id bigint, entry bigint, exit bigint", rows)
    ordered_df = order_chains(df, ["day"], rows_per_task)
    assert_rows(ordered_df, walk_chains(rows))


@pytest.mark.parametrize("lookahead", [1000, 12], ids=["one pass", "several passes"])
def test_cooldown_starts_at_last_retained_event(spark, generator, lookahead):
    events = [
        ("hot", make_timestamp(days=generator.randrange(70)), number)
        for number in range(60)
    ]
    events += [
        ("edge", make_timestamp(), 1),
        ("edge", make_timestamp(-1, days=14), 2),
        ("edge", make_timestamp(days=14), 3),
    ]
    expected, last_retained_at = [], {}
    for key, time, number in sorted(events):
        if key not in last_retained_at or time - last_retained_at[key] >= timedelta(
            days=14
        ):
            expected.append((key, time, number))
            last_retained_at[key] = time
    df = make_df(
        spark,
        "key string, time timestamp_ntz, number bigint",
        [*events, ("undated", None, 0)],
    )
    assert_rows(
        apply_cooldown(df, "key", "time", timedelta(days=14), lookahead), expected
    )


def test_sliding_windows_include_start_and_exclude_end(spark):
    seconds = [0, 14.999999, 15, 100]
    events_df = make_df(
        spark, "time timestamp_ntz", [(make_timestamp(second),) for second in seconds]
    )
    totals_df = sliding_window_totals(
        events_df,
        "time",
        [],
        {"n": "count(*)"},
        timedelta(minutes=1),
        timedelta(seconds=15),
    )
    assert_rows(
        totals_df,
        Counter(
            make_timestamp(end)
            for end in range(0, 200, 15)
            for s in seconds
            if end - 60 <= s < end
        ).items(),
    )


def test_histogram_quantiles_interpolate_within_a_bucket(spark):
    counts_df = make_df(
        spark, "a bigint, b bigint, n bigint", [(19, 19, 20), (0, 20, 20), (0, 18, 20)]
    )
    assert_rows(
        counts_df.selectExpr(histogram_quantile(95, {1: "a", 3: "b"}, "n")),
        [(1.0,), (2.9,), (3.0,)],
    )


def test_gaps_must_strictly_exceed_threshold(spark):
    seconds = (61, 121, 121, 130, 190.5)
    events_df = make_df(
        spark,
        "key string, time timestamp_ntz",
        [("a", make_timestamp(second)) for second in seconds],
    )
    gaps_df = gaps(
        events_df,
        "key",
        "time",
        timedelta(minutes=1),
        literal(make_timestamp()),
        literal(make_timestamp(300)),
    )
    assert_rows(
        gaps_df,
        [
            ("a", make_timestamp(), make_timestamp(61)),
            ("a", make_timestamp(130), make_timestamp(190.5)),
            ("a", make_timestamp(190.5), None),
        ],
    )


def test_sampling_depends_on_seed_not_partitioning(spark):
    def sample_ids(df, seed):
        return sorted(row.id for row in draw(df, ["id"], 400, seed).collect())

    df = spark.range(4000)
    sample = sample_ids(df, 1)
    assert len(set(sample)) == 400
    assert sample == sample_ids(df.repartition(7), 1) != sample_ids(df, 2)
    assert np.mean(sample) == pytest.approx(2000, abs=200)


def exact_wasserstein_distance(reference, current):
    points = np.unique([*reference, *current])
    cdfs = [
        np.searchsorted(np.sort(sample), points[:-1], side="right") / len(sample)
        for sample in (reference, current)
    ]
    return float(np.sum(np.abs(cdfs[0] - cdfs[1]) * np.diff(points)))


@pytest.fixture(scope="module")
def distributions():
    rng = np.random.default_rng(3)
    normal = rng.normal(size=3000)
    return {
        "equal": (normal, normal),
        "shifted": (normal, normal + 3),
        "alike": (normal, rng.normal(size=700)),
        "outlier": (np.append(normal, 1e9), rng.normal(size=900) * 2),
        "zeros": (np.where(normal > 2, normal * 1e4, 0), np.zeros(50)),
        "constant": (np.full(10, 5.0), np.array([5.0, 5.5])),
    }
