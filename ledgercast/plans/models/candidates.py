"""Candidate models with their estimators, default hyperparameters and search spaces."""

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.ml import Estimator
from pyspark.ml.feature import StandardScaler
from pyspark.ml.regression import LinearRegression

from ledgercast.plans.models.boosting import BoostingRegressor
from ledgercast.plans.models.forest import ForestRegressor

type Params = Mapping[str, int | float]


@dataclass(frozen=True)
class ParamRange:
    """A hyperparameter search range. Integer bounds yield integers; floats are log-uniform if ``log`` is set."""

    low: int | float
    high: int | float
    log: bool = False

    def draw(self, rng: random.Random) -> int | float:
        if isinstance(self.low, int):
            return rng.randint(self.low, self.high)
        if self.log:
            return round(
                math.exp(rng.uniform(math.log(self.low), math.log(self.high))), 4
            )
        return round(rng.uniform(self.low, self.high), 4)


@dataclass(frozen=True)
class ModelCandidate:
    """A model type. ``stages`` builds its pipeline stages from hyperparameters and a seed.

    ``grid`` is the search space for the quick random search, and ``ranges`` for the cross-validated search.
    """

    name: str
    stages: Callable[[Params, int], list[Estimator]]
    defaults: Params = field(default_factory=dict)
    grid: Mapping[str, Sequence[int | float]] = field(default_factory=dict)
    ranges: Mapping[str, ParamRange] = field(default_factory=dict)
    learns_log: bool = True

    def grid_trials(self, num_samples: int, seed: int) -> list[Params]:
        """Return the defaults, followed by up to ``num_samples`` other grid points sampled without replacement."""
        points = [
            {**self.defaults, **dict(zip(self.grid, values))}
            for values in product(*self.grid.values())
        ]
        non_default_points = [point for point in points if point != self.defaults]
        return [
            self.defaults,
            *random.Random(seed).sample(
                non_default_points, min(num_samples, len(non_default_points))
            ),
        ]

    def range_trials(self, num_samples: int, seed: int) -> list[Params]:
        """Sample hyperparameters from the ranges, preserving draw order so that any prefix is an unbiased sample."""
        rng = random.Random(seed)
        samples = (
            {name: param_range.draw(rng) for name, param_range in self.ranges.items()}
            for _ in range(num_samples)
        )
        return [{**self.defaults, **params} for params in samples]


def _build_linear_stages(params: Params, seed: int) -> list[Estimator]:
    """Build the scaling and linear regression stages.

    Some features are collinear (sums of others), so MLlib falls back to an iterative solver for the normal equations.
    """
    return [
        StandardScaler(inputCol="features", outputCol="standardised", withMean=True),
        LinearRegression(
            featuresCol="standardised",
            solver="normal",
            regParam=0.0,
            maxIter=2000,
            tol=1e-12,
        ),
    ]


def _build_forest_stages(params: Params, seed: int) -> list[Estimator]:
    feature_share = params.get("feature_share", 1)
    return [
        ForestRegressor(
            params["trees"],
            params["max_depth"],
            params["min_leaf"],
            feature_share,
            seed,
        )
    ]


def _build_boosting_stages(params: Params, seed: int) -> list[Estimator]:
    tree_params = (
        params["trees"],
        params["max_depth"],
        params["min_leaf"],
        params.get("feature_share", 1),
    )
    return [
        BoostingRegressor(
            *tree_params, seed, params["learning_rate"], params.get("row_share", 1)
        )
    ]


# Train on the raw target, because linear predictions in log space blow up after the inverse transform.
LINEAR = ModelCandidate("regressao_linear", _build_linear_stages, learns_log=False)
FOREST = ModelCandidate(
    "random_forest",
    _build_forest_stages,
    defaults={"trees": 150, "max_depth": 12, "min_leaf": 5, "feature_share": 0.5},
    grid={
        "trees": (100, 200),
        "max_depth": (8, 12, 16),
        "min_leaf": (3, 5, 10, 20),
        "feature_share": (0.3, 0.5, 0.8),
    },
    ranges={
        "trees": ParamRange(100, 300),
        "max_depth": ParamRange(6, 20),
        "min_leaf": ParamRange(2, 30),
        "feature_share": ParamRange(0.2, 1.0),
    },
)
BOOSTING = ModelCandidate(
    "gradient_boosting",
    _build_boosting_stages,
    defaults={"trees": 300, "learning_rate": 0.05, "max_depth": 6, "min_leaf": 20},
    grid={
        "trees": (200, 400),
        "learning_rate": (0.03, 0.05, 0.1),
        "max_depth": (4, 6, 8),
        "min_leaf": (10, 20, 50),
    },
    ranges={
        "trees": ParamRange(150, 600),
        "learning_rate": ParamRange(0.02, 0.2, log=True),
        "max_depth": ParamRange(3, 10),
        "min_leaf": ParamRange(5, 100),
    },
)
SUBSAMPLED_BOOSTING = ModelCandidate(
    "subsampled_boosting",
    _build_boosting_stages,
    defaults={
        "trees": 400,
        "learning_rate": 0.05,
        "max_depth": 6,
        "min_leaf": 1,
        "row_share": 0.8,
        "feature_share": 0.8,
    },
    grid={
        "trees": (300, 500),
        "learning_rate": (0.03, 0.05, 0.1),
        "max_depth": (4, 6, 8),
        "min_leaf": (1, 5, 10),
        "row_share": (0.7, 0.8, 1.0),
        "feature_share": (0.6, 0.8, 1.0),
    },
    ranges={
        "trees": ParamRange(200, 700),
        "learning_rate": ParamRange(0.02, 0.2, log=True),
        "max_depth": ParamRange(3, 9),
        "min_leaf": ParamRange(1, 20),
        "row_share": ParamRange(0.6, 1.0),
        "feature_share": ParamRange(0.5, 1.0),
    },
)
CANDIDATES = (LINEAR, FOREST, BOOSTING, SUBSAMPLED_BOOSTING)
