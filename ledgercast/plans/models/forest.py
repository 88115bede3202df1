"""A random forest regressor whose shuffle size does not grow with the number of tasks.

MLlib's forest has every partition send a dense histogram for every node, which for deep trees is gigabytes per task.
Here features are discretized into one-byte bins, so millions of rows fit in one *block*, and each task processes one
block for a subset of the trees. Trees grow level by level: tasks build histograms by node, feature and bin, the
non-empty bins are aggregated by tree, and only the best splits are collected to the driver. More cores mean fewer trees
per task, not more histograms. A single block needs no aggregation, so its tasks grow complete trees locally.
"""

import math
import sys
import threading
from abc import abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr

from ledgercast.operators.frames import union_all
from ledgercast.sources.files import VersionedDocument
from ledgercast.sources.scratch import materialize, releasing_shuffles

MAX_BINS = 32
# Only the bin edges are computed from a sample. The trees are trained on all rows.
ROWS_FOR_EDGES = 20_000
ROWS_PER_BLOCK = 3_000_000
NODES_PER_HISTOGRAM = 2048
MIN_ROWS_TO_COUNT_ALONE = 768
_ROWS_PER_CHUNK = 8192
_NODES_PER_CHUNK = 64
# Nodes are stored in level order, so the children of a tree's k-th split are nodes 2k + 1 and 2k + 2.
NODE_DTYPE = np.dtype([("feature", "<i2"), ("bin", "u1"), ("mean", "<f8")])
_SPLIT_DTYPE = np.dtype([*NODE_DTYPE.descr, ("gain", "<f8"), ("child_means", "<f8", 2)])
LEAF = -1
_BLOCK_SCHEMA = "block int, position long, bins binary, labels binary"
_HISTOGRAM_SCHEMA = (
    "tree int, first int, block int, occupied binary, counts binary, sums binary"
)
_TREE_SCHEMA = "tree int, nodes binary, gains array<double>"

# Pickle this module by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class RowOrder:
    """Hash-partitions rows by their unique ``keys`` and sorts each partition. Without keys, keeps the existing order."""

    keys: tuple[str, ...] = ()
    partitions: int = 1

    def arrange(self, df: DataFrame) -> DataFrame:
        return (
            df.repartition(self.partitions, *self.keys).sortWithinPartitions(*self.keys)
            if self.keys
            else df
        )

    def sample(self, df: DataFrame, fraction: float, seed: int) -> DataFrame:
        """Return the same rows as sampling after ``arrange``, but shuffle only the key columns."""
        if not self.keys:
            return df.sample(fraction, seed)
        keys_df = (
            self.arrange(df.select(*self.keys))
            .sample(fraction, seed)
            .toDF(*(f"_{key}" for key in self.keys))
        )
        return df.join(
            broadcast(keys_df),
            [expr(f"{key} <=> _{key}") for key in self.keys],
            "left_semi",
        )


AS_STORED = RowOrder()


class BinnedDataset:
    """Materialized ``features`` arrays and their ``label``, binned once and shared across concurrent fits.

    ``order`` is applied after binning, when each feature takes one byte instead of eight.
    """

    def __init__(self, dataset: DataFrame, seed: int, order: RowOrder = AS_STORED):
        self.spark = dataset.sparkSession
        self._order = order
        self._stored = {}
        self._storing = threading.Lock()
        self._rows = dataset.selectExpr(
            *order.keys, "double(label) AS label", "features"
        )
        self.count, self.sum_of_squares = self._rows.selectExpr(
            "count(*)", "sum(label * label)"
        ).first()
        if not self.count:
            raise ValueError("trees need at least one row to learn from")
        sample = (
            order.sample(self._rows, min(ROWS_FOR_EDGES / self.count, 1.0), seed)
            .select("features")
            .toArrow()
        )
        self.edges = [
            _compute_bin_edges(values)
            for values in _to_feature_matrix(sample["features"].combine_chunks()).T
        ]

    def blocks(self, count: int) -> DataFrame:
        """Return packed row batches in ``count`` partitions. A batch's ``position`` is independent of ``count``."""
        with self._storing:
            if count not in self._stored:
                schema = self._rows.selectExpr(
                    "* EXCEPT (features)", "binary(NULL) AS bins"
                ).schema
                binned_df = self._order.arrange(
                    self._rows.mapInArrow(partial(_bin_rows, edges=self.edges), schema)
                )
                id_exprs = (
                    f"spark_partition_id() % {count} AS block",
                    "monotonically_increasing_id() AS position",
                )
                packed_df = binned_df.selectExpr("bins", "label", *id_exprs).mapInArrow(
                    _pack_blocks, _BLOCK_SCHEMA
                )
                self._stored[count] = materialize(
                    packed_df.repartitionById(count, "block")
                )
            return self._stored[count]


class TreeRegressor(Estimator):
    """Base estimator for trees that predict ``label`` from ``features``, considering a feature subset at each split.

    Given the same rows in the same partitions, training produces the same trees on any cluster.
    """

    def __init__(
        self, trees: int, max_depth: int, min_leaf: int, feature_share: float, seed: int
    ):
        super().__init__()
        self.trees = trees
        self.max_depth = max_depth
        self.min_leaf = min_leaf
        self.feature_share = feature_share
        self.seed = seed

    def _fit(self, dataset: DataFrame) -> "ForestModel":
        return self.fit_binned(
            BinnedDataset(
                dataset.withColumn("features", vector_to_array("features")), self.seed
            )
        )

    @abstractmethod
    def block_count(self, dataset: BinnedDataset) -> int:
        """Return the number of blocks to partition the dataset into for training."""

    @abstractmethod
    def fit_binned(self, dataset: BinnedDataset) -> "ForestModel":
        """Fit a model on an already binned dataset."""

    def _growth(self, dataset: BinnedDataset) -> "Growth":
        num_candidates = math.ceil(self.feature_share * len(dataset.edges))
        return Growth(
            len(dataset.edges),
            num_candidates,
            self.max_depth,
            self.min_leaf,
            self.seed % 2**64,
        )


class ForestRegressor(TreeRegressor):
    """Grows each tree on a bootstrap sample."""

    def block_count(self, dataset: BinnedDataset) -> int:
        return math.ceil(dataset.count / ROWS_PER_BLOCK)

    def fit_binned(self, dataset: BinnedDataset) -> "ForestModel":
        edges = dataset.edges
        growth = self._growth(dataset)
        block_count = self.block_count(dataset)
        blocks = dataset.blocks(block_count)
        num_groups = min(
            math.ceil(2 * dataset.spark.sparkContext.defaultParallelism / block_count),
            self.trees,
        )

        def map_blocks(func: Callable, schema: str) -> DataFrame:
            groups = (
                range(offset, self.trees, num_groups) for offset in range(num_groups)
            )
            return union_all(
                blocks.mapInArrow(partial(func, growth=growth, trees=trees), schema)
                for trees in groups
            )

        if block_count == 1:
            return ForestModel.of(edges, map_blocks(_grow_trees, _TREE_SCHEMA))
        return ForestModel(
            edges,
            [
                growth.finish(levels)
                for levels in self._grow_levels(blocks, growth, map_blocks)
            ],
        )

    def _grow_levels(
        self, blocks: DataFrame, growth: "Growth", map_blocks: Callable
    ) -> list[list[np.ndarray]]:
        """Compute every tree's splits level by level, with one shuffle per level."""
        spark = blocks.sparkSession
        forest = [[] for _ in range(self.trees)]
        for depth in range(max(self.max_depth, 1)):
            routes = spark.sparkContext.broadcast(
                [list(map(_get_split_rules, levels)) for levels in forest]
            )
            hist_df = map_blocks(
                partial(_compute_level_histograms, routes=routes), _HISTOGRAM_SCHEMA
            )
            # Histograms are much larger once unpacked, so their partitions must not be coalesced by size.
            shuffled_df = hist_df.repartition(
                min(self.trees, 2 * spark.sparkContext.defaultParallelism),
                "tree",
                "first",
            )
            with releasing_shuffles(spark):
                splits_df = shuffled_df.groupBy("tree", "first").applyInArrow(
                    _make_split_selector(growth, depth),
                    "tree int, first int, splits binary",
                )
            splits_by_tree: dict[int, list[bytes]] = {}
            for tree, _, splits in sorted(splits_df.collect()):
                splits_by_tree.setdefault(tree, []).append(splits)
            routes.destroy()
            if not splits_by_tree:
                break
            for tree, chunks in splits_by_tree.items():
                forest[tree].append(np.frombuffer(b"".join(chunks), _SPLIT_DTYPE))
        return forest


class ForestModel(Model, MLReadable, MLWritable):
    """Holds the bin edges and each tree's nodes and per-feature gains. Adds the mean tree output as ``prediction``."""

    def __init__(
        self,
        edges: Sequence[Sequence[float]],
        trees: Sequence[tuple[bytes, Sequence[float]]],
    ):
        super().__init__()
        self.edges, self.trees = edges, trees
        self._shipped: Broadcast | None = None

    @classmethod
    def of(cls, edges: Sequence[Sequence[float]], trees: DataFrame) -> "ForestModel":
        return cls(
            edges, [(bytes(row.nodes), row.gains) for row in sorted(trees.collect())]
        )

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's fraction of a tree's squared error reduction, averaged over trees with at least one split."""
        importances = sum(
            np.array(gains) / (sum(gains) or 1) for _, gains in self.trees
        )
        return DenseVector(importances / (importances.sum() or 1))

    def _divisor(self) -> int:
        return len(self.trees)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self._shipped is None:
            self._shipped = dataset.sparkSession.sparkContext.broadcast(
                [nodes for nodes, _ in self.trees]
            )
        edges = self.edges
        trees = self._shipped
        divisor = self._divisor()

        @arrow_udf("double")
        def predict(features: pa.Array) -> pa.Array:
            bins = _binned(features, edges)
            return pa.array(
                sum(_predict_tree(nodes, bins) for nodes in trees.value) / divisor
            )

        return dataset.withColumn("prediction", predict(vector_to_array("features")))

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader(cls)


class _ForestWriter(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        spark, (nodes, gains) = self.sparkSession, zip(*self.model.trees)
        DefaultParamsWriter.saveMetadata(self.model, path, spark)
        VersionedDocument(spark, f"{path}/bins").write({"edges": self.model.edges})
        spark.createDataFrame(
            list(zip(range(len(nodes)), nodes, gains)), _TREE_SCHEMA
        ).write.parquet(f"{path}/trees")


class _ForestReader(MLReader):
    def __init__(self, kind: type[ForestModel]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> ForestModel:
        trees_df = self.sparkSession.read.parquet(f"{path}/trees")
        return self.kind.of(
            VersionedDocument(self.sparkSession, f"{path}/bins").read()["edges"],
            trees_df,
        )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1)


def _compute_bin_edges(values: np.ndarray) -> list[float]:
    """Return midpoints between adjacent values that form up to ``MAX_BINS`` bins, as equal in count as ties allow."""
    distinct, counts = np.unique(values, return_counts=True)
    cuts = np.arange(len(distinct) - 1)
    if len(distinct) > MAX_BINS:
        cum_counts = np.cumsum(counts)
        cuts = []
        offset = 0
        for bins_left in range(MAX_BINS, 1, -1):
            cuts.append(
                min(
                    np.searchsorted(
                        cum_counts, offset + (len(values) - offset) / bins_left
                    ),
                    len(distinct) - 2,
                )
            )
            offset = cum_counts[cuts[-1]]
        cuts = np.unique(cuts)
    return ((distinct[cuts] + distinct[cuts + 1]) / 2).tolist()


def _binned(features: pa.Array, edges: Sequence[Sequence[float]]) -> np.ndarray:
    return np.column_stack(
        [
            np.searchsorted(*pair).astype(np.uint8)
            for pair in zip(edges, _to_feature_matrix(features).T)
        ]
    )


def _bin_rows(
    batches: Iterator[pa.RecordBatch], edges: Sequence[Sequence[float]]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bins = pa.py_buffer(_binned(batch["features"], edges).tobytes())
        row_bins = pa.Array.from_buffers(
            pa.binary(len(edges)), len(batch), [None, bins]
        )
        yield batch.drop_columns("features").append_column(
            "bins", row_bins.cast(pa.binary())
        )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bins = b"".join(batch["bins"].to_numpy(zero_copy_only=False))
        labels = batch["label"].to_numpy().tobytes()
        key_cols = {name: batch[name][:1] for name in ("block", "position")}
        yield pa.record_batch({**key_cols, "bins": [bins], "labels": [labels]})


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the partition's block id, row-major bins and labels, or nothing if the partition is empty."""
    chunks = sorted(
        (chunk for batch in batches for chunk in batch.to_pylist()),
        key=lambda chunk: chunk["position"],
    )
    if chunks:
        bins, labels = (
            b"".join(chunk.pop(name) for chunk in chunks) for name in ("bins", "labels")
        )
        yield chunks[0]["block"], np.frombuffer(bins, np.uint8), np.frombuffer(labels)


def _get_split_rules(splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return splits["feature"].copy(), splits["bin"].copy()


@dataclass(frozen=True)
class Growth:
    """Tree hyperparameters and split selection.

    Histograms are complex arrays indexed by candidate feature, node and bin. The real part holds the row count and the
    imaginary part holds the label sum.
    """

    features: int
    tried: int
    max_depth: int
    min_leaf: int
    seed: int

    def tried_features(
        self, tree: int, depth: int, first: int, nodes: int
    ) -> np.ndarray:
        """Sample the candidate features for each node in a histogram. Seeded so that every task gets the same ones."""
        sort_keys = np.random.default_rng([self.seed, tree, 1, depth, first]).random(
            (nodes, self.features)
        )
        return np.argsort(sort_keys)[:, : self.tried].T.copy()

    def best_splits(self, histogram: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the split that most reduces each node's squared error, with at least ``min_leaf`` rows per child."""
        slices = (
            slice(first, first + _NODES_PER_CHUNK)
            for first in range(0, histogram.shape[1], _NODES_PER_CHUNK)
        )
        return np.concatenate(
            [self._weigh_splits(histogram[:, s], candidates[:, s]) for s in slices],
            dtype=_SPLIT_DTYPE,
        )

    def _weigh_splits(
        self, histogram: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        cumsum = np.cumsum(histogram, axis=2)
        total = cumsum[:, :, -1:]
        n_left = cumsum.real
        n_right = total.real - cumsum.real
        left_mean = cumsum.imag / np.maximum(n_left, 1)
        right_mean = (total.imag - cumsum.imag) / np.maximum(n_right, 1)
        gains = np.where(
            np.minimum(n_left, n_right) >= self.min_leaf,
            n_left * n_right * (left_mean - right_mean) ** 2,
            0,
        )
        node = np.arange(histogram.shape[1])
        best_candidate = gains.max(axis=2).argmax(axis=0)
        best = best_candidate, node, gains[best_candidate, node].argmax(axis=1)
        # Don't split when the child means differ only by floating-point error.
        has_gain = (gains[best] > 0) & ~np.isclose(
            left_mean[best], right_mean[best], rtol=1e-9, atol=0
        )
        splits = np.zeros(len(node), _SPLIT_DTYPE)
        splits["feature"] = np.where(
            has_gain & (self.max_depth > 0), candidates[best_candidate, node], LEAF
        )
        splits["bin"], splits["child_means"] = best[2], np.column_stack(
            [left_mean[best], right_mean[best]]
        )
        row_counts = np.maximum(total.real[0, :, 0], 1)
        splits["mean"], splits["gain"] = (
            total.imag[0, :, 0] / row_counts,
            gains[best] / row_counts,
        )
        return splits

    def finish(self, levels: Sequence[np.ndarray]) -> tuple[bytes, list[float]]:
        """Add leaves below the last splits, and return the serialized nodes and per-feature squared error reduction."""
        splits = np.concatenate(levels)
        last_level = levels[-1]
        means = np.concatenate(
            [
                splits["mean"],
                last_level["child_means"][last_level["feature"] != LEAF].ravel(),
            ]
        )
        nodes = np.zeros(len(means), NODE_DTYPE)
        nodes["feature"], nodes["mean"] = LEAF, means
        nodes["feature"][: len(splits)], nodes["bin"][: len(splits)] = _get_split_rules(
            splits
        )
        internal = splits[splits["feature"] != LEAF]
        return (
            nodes.tobytes(),
            np.bincount(internal["feature"], internal["gain"], self.features)
            .astype(float)
            .tolist(),
        )


class _BootstrapSample:
    """One tree's bootstrap sample of a block, sorted by node at the current level, with row counts in ``sizes``.

    Row order is preserved within each node, which keeps floating-point sums reproducible.
    """

    def __init__(
        self,
        growth: Growth,
        tree: int,
        block: int,
        bins: np.ndarray,
        labels: np.ndarray,
    ):
        indices = np.random.default_rng([growth.seed, tree, 0, block]).integers(
            len(labels), size=len(labels)
        )
        counts = np.bincount(indices)
        self.growth = growth
        self.tree = tree
        self.bins = bins
        self.depth = 0
        self.nodes = 1
        self.rows = np.flatnonzero(counts > 0)
        self.sizes, self.weight = np.array([len(self.rows)]), counts[self.rows] * (
            1 + 1j * labels[self.rows]
        )

    def descend(self, *routes: tuple[np.ndarray, np.ndarray]) -> None:
        """Route rows down one level for each set of split rules in ``routes``, dropping rows that are at a leaf."""
        node_ids = np.repeat(np.arange(self.nodes), self.sizes)
        for feature, threshold in routes:
            is_split = feature != LEAF
            self.depth, self.nodes = self.depth + 1, 2 * int(is_split.sum())
            # Rows at a leaf go to a sentinel node past the end of the level, which maps to the next level's sentinel.
            left_child = np.append(
                np.where(is_split, 2 * (np.cumsum(is_split) - 1), self.nodes),
                self.nodes,
            )
            feature = np.append(feature * is_split, 0)
            threshold = np.append(np.where(is_split, threshold, MAX_BINS), MAX_BINS)
            for rows, node in _iter_chunks(self.rows, node_ids):
                gather = partial(np.ndarray.take, indices=node, mode="wrap")
                bins = self.bins.take(
                    rows * self.growth.features + gather(feature), mode="wrap"
                )
                np.add(gather(left_child), bins > gather(threshold), out=node)
        self.sizes = np.bincount(node_ids, minlength=self.nodes)[: self.nodes]
        order = np.argsort(
            node_ids.astype(np.min_scalar_type(self.nodes)), kind="stable"
        )[: self.sizes.sum()]
        self.rows, self.weight = self.rows.take(order, mode="wrap"), self.weight.take(
            order, mode="wrap"
        )

    def histograms(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the first node's index, the histogram and the candidate features for each node batch in this level."""
        starts = np.cumsum(self.sizes) - self.sizes
        for first in range(0, self.nodes, NODES_PER_HISTOGRAM):
            sizes = self.sizes[first : first + NODES_PER_HISTOGRAM]
            candidates = self.growth.tried_features(
                self.tree, self.depth, first, len(sizes)
            )
            hist = np.zeros((len(candidates), len(sizes), MAX_BINS), complex)
            is_large = sizes >= MIN_ROWS_TO_COUNT_ALONE
            for node in np.flatnonzero(is_large):
                start = starts[first + node]
                self._count_alone(
                    slice(start, start + sizes[node]),
                    candidates[:, node],
                    hist[:, node],
                )
            remaining = starts[first] + np.flatnonzero(np.repeat(~is_large, sizes))
            self._count_together(
                remaining,
                np.repeat(np.flatnonzero(~is_large), sizes[~is_large]),
                candidates,
                hist,
            )
            yield first, hist, candidates

    def _count_alone(
        self, row_slice: slice, candidates: np.ndarray, hist: np.ndarray
    ) -> None:
        """Accumulate one node's histogram by column. Its rows share candidate features, avoiding a per-row lookup."""
        bin_matrix = self.bins.reshape(-1, self.growth.features)
        feature_hists = list(hist)
        for rows, weight in _iter_chunks(self.rows[row_slice], self.weight[row_slice]):
            for cells, bins in zip(
                feature_hists,
                bin_matrix.take(rows, axis=0, mode="wrap")
                .T[candidates]
                .astype(np.intp),
            ):
                np.add.at(cells, bins, weight)

    def _count_together(
        self,
        positions: np.ndarray,
        nodes: np.ndarray,
        candidates: np.ndarray,
        hist: np.ndarray,
    ) -> None:
        for chunk, node in _iter_chunks(positions, nodes):
            bins = (
                self.bins.reshape(-1, self.growth.features)
                .take(self.rows.take(chunk), axis=0)
                .ravel()
            )
            row_offsets = np.arange(0, len(bins), self.growth.features)
            weight = self.weight.take(chunk)
            node_offsets = node * MAX_BINS
            indices = np.empty_like(node)
            for cells, feature in zip(hist.reshape(len(candidates), -1), candidates):
                # All indices are in bounds; "wrap" avoids the copy of ``out`` that ``take`` makes in its default mode.
                feature.take(node, out=indices, mode="wrap")
                indices += row_offsets
                np.add.at(
                    cells,
                    np.add(node_offsets, bins.take(indices, mode="wrap"), out=indices),
                    weight,
                )


def _iter_chunks(*arrays: np.ndarray) -> Iterator[list[np.ndarray]]:
    for start in range(0, len(arrays[0]), _ROWS_PER_CHUNK):
        yield [values[start : start + _ROWS_PER_CHUNK] for values in arrays]


def _grow_trees(
    batches: Iterator[pa.RecordBatch], growth: Growth, trees: range
) -> Iterator[pa.RecordBatch]:
    for block in _unpack_blocks(batches):
        for tree in trees:
            sample, levels = _BootstrapSample(growth, tree, *block), []
            while sample.nodes:
                levels.append(
                    np.concatenate(
                        [
                            growth.best_splits(*split_args)
                            for _, *split_args in sample.histograms()
                        ]
                    )
                )
                if len(levels) >= growth.max_depth:
                    break
                sample.descend(_get_split_rules(levels[-1]))
            nodes, gains = growth.finish(levels)
            yield pa.record_batch(
                {**_to_int32_columns(tree=tree), "nodes": [nodes], "gains": [gains]}
            )


def _compute_level_histograms(
    batches: Iterator[pa.RecordBatch], growth: Growth, trees: range, routes: Broadcast
) -> Iterator[pa.RecordBatch]:
    for block in _unpack_blocks(batches):
        for tree in trees:
            sample = _BootstrapSample(growth, tree, *block)
            sample.descend(*routes.value[tree])
            for first, histogram, _ in sample.histograms():
                occupied = histogram.real > 0
                cells = histogram[occupied]
                packed = {
                    "occupied": np.packbits(occupied),
                    "counts": cells.real.astype(np.int32),
                    "sums": cells.imag,
                }
                key_cols = _to_int32_columns(tree=tree, first=first, block=block[0])
                yield pa.record_batch(
                    key_cols
                    | {name: [values.tobytes()] for name, values in packed.items()}
                )


def _make_split_selector(growth: Growth, depth: int) -> Callable[[pa.Table], pa.Table]:
    """Return a function that merges partial histograms and selects the best splits.

    Histograms are summed in block order, so floating-point rounding never depends on task completion order.
    """

    def select_splits(partials: pa.Table) -> pa.Table:
        tree = partials["tree"][0].as_py()
        first = partials["first"][0].as_py()
        histogram = np.zeros(8 * partials["occupied"][0].as_buffer().size, complex)
        for index in np.argsort(partials["block"].to_numpy()):
            occupied, counts, sums = (
                partials[name][index].as_py() for name in ("occupied", "counts", "sums")
            )
            cells = np.flatnonzero(np.unpackbits(np.frombuffer(occupied, np.uint8)))
            histogram[cells] += np.frombuffer(counts, np.int32) + 1j * np.frombuffer(
                sums
            )
        histogram = histogram.reshape(growth.tried, -1, MAX_BINS)
        splits = growth.best_splits(
            histogram, growth.tried_features(tree, depth, first, histogram.shape[1])
        )
        return pa.table(
            {**_to_int32_columns(tree=tree, first=first), "splits": [splits.tobytes()]}
        )

    return select_splits


def _predict_tree(tree: bytes, bins: np.ndarray) -> np.ndarray:
    nodes = np.frombuffer(tree, NODE_DTYPE)
    is_split = nodes["feature"] != LEAF
    # Leaves point to themselves, so the traversal can be vectorized across all rows.
    left_child = np.where(is_split, 2 * np.cumsum(is_split) - 1, np.arange(len(nodes)))
    feature = np.where(is_split, nodes["feature"], 0)
    threshold = np.where(is_split, nodes["bin"], MAX_BINS)
    row_offsets = np.arange(len(bins)) * bins.shape[1]
    node = np.zeros(len(bins), np.int64)
    while is_split.take(node).any():
        node = left_child.take(node) + (
            bins.take(row_offsets + feature.take(node)) > threshold.take(node)
        )
    return nodes["mean"][node]


def _to_int32_columns(**values: int) -> dict[str, pa.Array]:
    return {name: pa.array([value], pa.int32()) for name, value in values.items()}
