"""Predict the probability that a statement is missing an index, from its cost metrics and SQL keywords."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.times import start_of_day
from fleetvitals.sources.storage import create_scratch_folder, materialize

_EXAMPLE_KEYS = ["server_name", "collected_at", "query_text"]
_METRIC_COLUMNS = [
    "avg_logical_reads",
    "avg_worker_time",
    "avg_elapsed_time",
    "execution_count",
]
_KEYWORDS = [
    "select",
    "insert",
    "update",
    "delete",
    "exec",
    "where",
    "join",
    "like",
    "order",
    "group",
]


def build_labelled_examples(query_stats: DataFrame) -> DataFrame:
    """Return one row per server, collection and statement text, with its ``label`` and feature columns."""
    return (
        query_stats.filter(
            F.col("query_text").isNotNull() & F.col("has_missing_index").isin(0, 1)
        )
        .groupBy(*_EXAMPLE_KEYS)
        .agg(
            F.max("has_missing_index").alias("label"),
            *(F.max(name).alias(name) for name in _METRIC_COLUMNS),
        )
        .select(
            *_EXAMPLE_KEYS,
            "label",
            *(
                feature.alias(name)
                for name, feature in _build_feature_columns().items()
            ),
        )
    )


def fit(examples: DataFrame) -> PipelineModel:
    """Fit a lightly regularized logistic regression on ``build_labelled_examples`` output. Server name is not a feature."""
    feature_columns = [
        name for name in examples.columns if name not in (*_EXAMPLE_KEYS, "label")
    ]
    assembler = VectorAssembler(inputCols=feature_columns, outputCol="features")
    model = Pipeline(
        stages=[assembler, LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4)]
    ).fit(examples)
    # Save and reload to drop the training summary. Otherwise it is shipped to every scoring task along with the
    # SparkSession it references, which cannot be serialized once any job has observed a metric.
    path = f"{create_scratch_folder(examples.sparkSession, 'missing-index')}/model"
    model.save(path)
    return PipelineModel.load(path)


def predict_missing_indexes(query_stats: DataFrame, train_before: date) -> DataFrame:
    """Train on examples collected before ``train_before`` and score the rest. Scores are null without training data."""
    examples = materialize(build_labelled_examples(query_stats), "statement-examples")
    is_training = F.col("collected_at") < start_of_day(train_before)
    train_df = examples.filter(is_training)
    test_df = examples.filter(~is_training)
    if train_df.isEmpty():
        return test_df.select(
            *_EXAMPLE_KEYS, "label", F.lit(None).cast("double").alias("probability")
        )
    scored = fit(train_df).transform(test_df)
    # Use 1 - P(class 0), because a model trained on only negative examples has no probability for class 1.
    return scored.select(
        *_EXAMPLE_KEYS,
        "label",
        (1 - vector_to_array("probability")[0]).alias("probability"),
    )


def _build_feature_columns() -> dict[str, Column]:
    features = {}
    for name in _METRIC_COLUMNS:
        features[f"log_{name}"] = F.log1p(F.greatest(F.col(name), F.lit(0)))
        features[f"lacks_{name}"] = F.col(name).isNull()
    for keyword in _KEYWORDS:
        features[f"has_{keyword}"] = F.col("query_text").rlike(rf"(?i)\b{keyword}\b")
    return features
