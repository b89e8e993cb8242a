"""Predict full backup durations for planning backup windows.

Duration is roughly size divided by server throughput. On a log scale, this becomes a fleet-wide
linear model of the uncompressed and compressed sizes plus a per-server offset.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.times import start_of_day
from fleetvitals.history.backups import BACKUP_KEY
from fleetvitals.operators.lookups import lookup
from fleetvitals.sources.storage import materialize

_SIZE_COLUMNS = ["uncompressed_mb", "compressed_mb"]

# Shrink each server's offset towards zero, as if it had this many extra backups with zero residual.
_PRIOR_BACKUPS = 1


@dataclass(frozen=True)
class DurationModel:
    """A fleet-wide regression model and a (server_name, offset) table of per-server corrections."""

    regression: LinearRegressionModel
    server_offsets: DataFrame

    @classmethod
    def fit(cls, backups: DataFrame) -> "DurationModel":
        """Fit on the output of ``measured_backups``. Offsets use the median residual to be robust to stalled backups."""
        examples = _with_features(backups).withColumn("label", F.log("elapsed_sec"))
        regression = LinearRegression(solver="normal", regParam=1e-3).fit(examples)
        median_residual = F.percentile_approx(
            F.col("label") - F.col("prediction"), 0.5, 1000
        )
        offset = median_residual * F.count("*") / (F.count("*") + _PRIOR_BACKUPS)
        return cls(
            regression,
            regression.transform(examples)
            .groupBy("server_name")
            .agg(offset.alias("offset")),
        )

    def predict(self, backups: DataFrame) -> DataFrame:
        """Add a ``predicted_sec`` column. Servers not seen in training get an offset of zero."""
        scored = self.regression.transform(_with_features(backups))
        predicted_sec = F.exp(F.col("prediction") + F.coalesce("offset", F.lit(0.0)))
        with_offsets = lookup(scored, self.server_offsets, ["server_name"], "left")
        return with_offsets.select(
            *backups.columns, predicted_sec.alias("predicted_sec")
        )


def measured_backups(backup_sets: DataFrame) -> DataFrame:
    """Return one row per backup whose sizes and duration are all positive."""
    metric_columns = [*_SIZE_COLUMNS, "elapsed_sec"]
    valid_backups = backup_sets.dropna(subset=[*BACKUP_KEY, *metric_columns]).filter(
        F.least(*metric_columns) > 0
    )
    return valid_backups.groupBy(*BACKUP_KEY).agg(
        *(F.max(name).alias(name) for name in metric_columns)
    )


def predict_backup_durations(backup_sets: DataFrame, train_before: date) -> DataFrame:
    """Train on backups finished before ``train_before`` and predict the rest. Predictions are null without training data."""
    backups = materialize(measured_backups(backup_sets), "measured-backups")
    is_training = F.col("finished_at") < start_of_day(train_before)
    train_df = backups.filter(is_training)
    test_df = backups.filter(~is_training)
    if train_df.isEmpty():
        return test_df.withColumn("predicted_sec", F.lit(None).cast("double")).drop(
            *_SIZE_COLUMNS
        )
    return DurationModel.fit(train_df).predict(test_df).drop(*_SIZE_COLUMNS)


def _with_features(backups: DataFrame) -> DataFrame:
    log_features = {f"log_{name}": F.log(name) for name in _SIZE_COLUMNS}
    return VectorAssembler(
        inputCols=list(log_features), outputCol="features"
    ).transform(backups.withColumns(log_features))
