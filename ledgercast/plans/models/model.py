"""A fitted model, bundled with the preprocessing needed to forecast from raw features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgercast.errors import MissingInputError
from ledgercast.functions.sql import literal
from ledgercast.session import parallel_map
from ledgercast.sources.files import VersionedDocument


def feature_array(fill_values: Mapping[str, float]) -> Column:
    """Assemble the features into an array column, imputing nulls because the models don't accept them."""
    imputed_sql = ", ".join(
        f"coalesce(double({name}), {literal(value)})"
        for name, value in fill_values.items()
    )
    return expr(f"array({imputed_sql})")


def feature_vector(fill_values: Mapping[str, float]) -> Column:
    """Return ``feature_array`` as an MLlib vector column named ``features``."""
    return array_to_vector(feature_array(fill_values)).alias("features")


@dataclass(frozen=True)
class Model:
    """A weighted average of MLlib pipelines. Inverts the ``log(1 + outflow)`` transform if ``log_target`` is set."""

    algorithm: str
    fills: Mapping[str, float]
    log_target: bool
    weights: Sequence[float]
    parts: Sequence[PipelineModel]

    @property
    def inputs(self) -> list[str]:
        return list(self.fills)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column with the unclipped prediction in currency units."""
        scored_df = df.select(
            expr("struct(*) AS given"), feature_vector(self.fills), expr("0D AS total")
        )
        for weight, pipeline in zip(self.weights, self.parts):
            total_expr = f"total + {literal(weight)} * prediction AS total"
            scored_df = pipeline.transform(scored_df).selectExpr(
                "given", "features", total_expr
            )
        return scored_df.selectExpr(
            "given.*", f"{'expm1(total)' if self.log_target else 'total'} AS predicted"
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the squared error reduction, or an empty dict for non-tree models."""
        regressors = [pipeline.stages[-1] for pipeline in self.parts]
        if not hasattr(regressors[0], "featureImportances"):
            return {}
        scores = sum(
            weight * model.featureImportances.toArray()
            for weight, model in zip(self.weights, regressors)
        )
        return dict(zip(self.inputs, (scores / (scores.sum() or 1)).tolist()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new folder. The metadata is written last and serves as the completion marker."""
        parallel_map(
            spark,
            lambda index: self.parts[index].save(f"{path}/part-{index}"),
            range(len(self.parts)),
        )
        metadata = {
            name: getattr(self, name)
            for name in ("algorithm", "fills", "log_target", "weights")
        }
        VersionedDocument(spark, f"{path}/description").write(metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        metadata = VersionedDocument(spark, f"{path}/description").read()
        if metadata is None:
            raise MissingInputError(["description"], path)
        pipeline_paths = [
            f"{path}/part-{index}" for index in range(len(metadata["weights"]))
        ]
        return cls(
            **metadata, parts=parallel_map(spark, PipelineModel.load, pipeline_paths)
        )
