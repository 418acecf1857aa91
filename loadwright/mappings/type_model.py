"""Predict a transformation's type from its name, settings and ports."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.text import first_non_empty
from loadwright.mappings.catalog import explode_transformations
from loadwright.mappings.exports import (
    effective_settings,
    port_expression,
    parse_well_formed_exports,
)
from loadwright.operators import lookup_point
from loadwright.scratch import stage

HASHED_FEATURES = 4096
SMOOTHING = 0.01


def predict_types(
    exports: DataFrame, held_out: Column, max_types: int = 256
) -> DataFrame:
    """Return ``declared_type``, ``predicted_type`` and ``baseline_type`` for each transformation.

    Both predictors are trained on labeled rows that are not ``held_out``. The baseline is the
    most frequent type for the name's prefix, or overall for unseen prefixes. The naive Bayes
    model overrides it, except for prefixes where it did not significantly beat it in training.
    To bound its size, the model learns only the ``max_types`` most frequent types; the baseline
    covers all types.
    """
    examples = _build_examples(exports, held_out)
    staged = stage(examples, trainable=F.count_if("trains"))
    df = staged.frame
    if not staged.metrics["trainable"]:
        null_string = F.lit(None).cast("string")
        return _select_predictions(df, null_string, null_string)

    train_df = df.where("trains")
    type_counts = (
        train_df.groupBy("declared_type")
        .count()
        .orderBy(F.desc("count"), "declared_type")
    )
    types = [row.declared_type for row in type_counts.limit(max_types).collect()]
    scored = _with_model_prediction(df, train_df, sorted(types))
    prefix_stats = _compute_prefix_stats(scored.where("trains"))
    scored_with_stats = lookup_point(scored, prefix_stats, ["prefix"], sample_from=df)
    baseline = F.coalesce("usual_type", F.lit(types[0]))
    predicted = F.when(F.col("keep_usual"), baseline).otherwise(F.col("model_type"))
    return _select_predictions(scored_with_stats, predicted, baseline)


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the count and the model and baseline accuracy of labeled held-out rows."""

    def accuracy(prediction_col: str) -> Column:
        return F.avg((F.col(prediction_col) == F.col("declared_type")).cast("double"))

    return predictions.where(
        F.col("held_out") & F.col("declared_type").isNotNull()
    ).agg(
        F.count("*").alias("n_held_out"),
        accuracy("predicted_type").alias("model_accuracy"),
        accuracy("baseline_type").alias("baseline_accuracy"),
    )


def _build_examples(exports: DataFrame, held_out: Column) -> DataFrame:
    def build_tokens(namespace: str, texts: Column) -> Column:
        return F.transform(
            texts, lambda text: F.concat(F.lit(f"{namespace}:"), F.lower(text))
        )

    def extract_leading_call(port: Column) -> Column:
        return F.regexp_extract(port_expression(port), r"\A\s*(\w*\(|)", 1)

    prefix = F.substring_index("transformation", "_", 1)
    setting_names = effective_settings(F.col("element"))["name"]
    port_suffixes = F.transform(
        "element.ports.name", lambda name: F.substring_index(name, "_", -1)
    )
    features = F.concat(
        build_tokens("prefix", F.array(prefix)),
        build_tokens("setting", setting_names),
        build_tokens("settings", F.array(F.size(setting_names).cast("string"))),
        build_tokens("port", port_suffixes),
        build_tokens("computes", F.transform("element.ports", extract_leading_call)),
    )
    parsed = parse_well_formed_exports(
        exports, ["transformations", "settings", "ports"]
    )
    examples = explode_transformations(parsed).select(
        "doc_id",
        "transformation_pos",
        first_non_empty(F.lower("transformation_type")).alias("declared_type"),
        held_out.alias("held_out"),
        prefix.alias("prefix"),
        F.array_compact(F.array_distinct(features)).alias("tokens"),
    )
    return examples.withColumn(
        "trains", F.col("declared_type").isNotNull() & ~F.col("held_out")
    )


def _with_model_prediction(
    df: DataFrame, train_df: DataFrame, types: list[str]
) -> DataFrame:
    """Fit naive Bayes on hashed tokens and add its prediction as ``model_type``.

    Training sums integer counts, so the model is deterministic.
    """
    label_indexer = StringIndexerModel.from_labels(
        types, "declared_type", "label", handleInvalid="skip"
    )
    classifier = Pipeline(
        stages=[
            HashingTF(
                inputCol="tokens", outputCol="features", numFeatures=HASHED_FEATURES
            ),
            NaiveBayes(smoothing=SMOOTHING, probabilityCol="", rawPredictionCol=""),
            IndexToString(inputCol="prediction", outputCol="model_type", labels=types),
        ]
    ).fit(label_indexer.transform(train_df))
    return classifier.transform(df).drop("tokens", "features", "prediction")


def _most_frequent_type() -> Column:
    """Return the most frequent type in ``(declared_type, count)`` rows; break ties alphabetically."""
    return F.min_by("declared_type", F.struct(-F.col("count"), "declared_type"))


def _compute_prefix_stats(scored: DataFrame) -> DataFrame:
    """Return each prefix's most frequent type and whether the model fails to beat it significantly."""
    type_counts = scored.groupBy("prefix", "declared_type").agg(
        F.count("*").alias("count"),
        F.count_if(F.col("model_type") == F.col("declared_type")).alias("model_hits"),
    )
    model_gain = F.sum("model_hits") - F.max("count")
    return type_counts.groupBy("prefix").agg(
        _most_frequent_type().alias("usual_type"),
        (model_gain <= 2 * F.sqrt(F.sum("count"))).alias("keep_usual"),
    )


def _select_predictions(
    df: DataFrame, predicted: Column, baseline: Column
) -> DataFrame:
    return df.select(
        "doc_id",
        "transformation_pos",
        "declared_type",
        "held_out",
        predicted.alias("predicted_type"),
        baseline.alias("baseline_type"),
    )
