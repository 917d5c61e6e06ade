"""Train models that extract a field from note text, as a low-cost alternative to a language model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lower, sha2, unhex, when

from cohortforge.operators import decision_list
from cohortforge.operators.joins import broadcast_if_small, join_lookup
from cohortforge.operators.rows import filter_not_null
from cohortforge.plans.extraction.rules import Extractor, extract_tnm
from cohortforge.plans.learning.labels import is_held_out
from cohortforge.session import changed_settings, materialize_with_metric
from cohortforge.sources.warehouse import Warehouse

MIN_EXAMPLES = 2

# Splitting text into phrases is CPU-intensive for its input size, so spread even small inputs across all cores.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"
}


def train_field_model(
    notes: DataFrame,
    labels: DataFrame,
    warehouse: Warehouse,
    field: str,
    min_examples: int = MIN_EXAMPLES,
) -> DataFrame:
    """Train on labelled notes outside the holdout set, save the model, and score every note with the saved model.

    The model is stored in ``models.<field>_rules``, and its holdout accuracy is reported in
    ``audit.<field>_model``. The predictions have ``note_id``, ``held_out``, ``gold``, ``label`` and ``confidence``.
    A phrase becomes a rule if it occurs in at least ``min_examples`` training notes, regardless of corpus size.
    Note text is materialized only for the training set.
    """
    notes = filter_not_null(notes, "note_id").select("note_id", "note_text")
    text = F.max("note_text").alias("note_text")
    training_labels = broadcast_if_small(
        labels.filter(isnotnull("gold") & ~is_held_out())
    )
    with changed_settings(warehouse.spark, _SMALL_PARTITION_SETTINGS):
        training = (
            join_lookup(notes, training_labels, ["note_id"], "inner")
            .groupBy("note_id", "gold")
            .agg(text)
        )
        training, n_examples = materialize_with_metric(training, count("*"))
        rules = warehouse.replace(
            _get_model_table_name(field),
            decision_list.train(training, "note_text", "gold", min_examples),
        )

        texts = (
            notes.groupBy("note_id")
            .agg(text)
            .join(labels, "note_id", "left")
            .withColumn("held_out", is_held_out())
        )
        predictions = warehouse.replace(
            f"staging.learned_{field}", decision_list.predict(texts, "note_text", rules)
        )
    is_correct = when(col("held_out"), (col("gold") == col("label")).cast("int"))
    metrics = predictions.agg(
        count(is_correct).alias("held_out_notes"),
        avg(is_correct).alias("held_out_accuracy"),
    )
    warehouse.report(
        f"audit.{field}_model",
        {"training_notes": n_examples, **metrics.first().asDict()},
    )
    return predictions.select("note_id", "held_out", "gold", "label", "confidence")


def load_model_extractor(warehouse: Warehouse) -> Extractor:
    """Return an extractor that predicts site and stage with the models in ``warehouse`` and extracts TNM by rule."""

    def extract(notes: DataFrame) -> DataFrame:
        keyed = notes.withColumn("_digest", unhex(sha2("note_text", 256)))
        texts = keyed.select("_digest", "note_text").distinct()
        for field in ("primary_site", "ajcc_stage"):
            predictions = decision_list.predict(
                texts, "note_text", warehouse.read(_get_model_table_name(field))
            )
            keyed = join_lookup(
                keyed,
                predictions.select("_digest", col("label").alias(field)),
                ["_digest"],
            )
        return keyed.withColumn("tnm_stage", extract_tnm(lower("note_text"))).drop(
            "_digest"
        )

    return extract


def _get_model_table_name(field: str) -> str:
    return f"models.{field}_rules"
