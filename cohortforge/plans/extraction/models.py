"""Run language model inference on notes inside Spark tasks.

Calls are slow and cost money, so prompts are deduplicated and every reply is cached in a table. A prompt
that the same model has already answered is never sent again.
"""

from __future__ import annotations

import math
import pkgutil
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    lit,
    nullif,
    pandas_udf,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)

from cohortforge.functions.casts import strict_number
from cohortforge.functions.text import strip_white_space
from cohortforge.operators.joins import broadcast_if_small, join_lookup
from cohortforge.plans.extraction.replies import (
    DISEASE_FIELDS,
    with_reply_fields,
    strip_code_fences,
)
from cohortforge.plans.extraction.rules import Extractor
from cohortforge.session import get_shared_folder, materialize_with_metric
from cohortforge.sources import hadoop
from cohortforge.sources.warehouse import Warehouse

CLIENT_CONFIG_KEY = "spark.cohortforge.model.client"
COMPLETIONS = "raw.model_completions"
CALL_REPORT = "audit.model_calls"

# The recorded replies were generated with this exact prompt wording.
ABSTRACTION_PROMPT = (
    "You are a cancer registry abstractor. From the clinical note, return ONLY valid JSON with keys: "
    "primary_site (string), histology (string), tnm_stage (string), ajcc_stage (string), "
    "treatments (array of strings), biomarkers (array of strings). No prose, no markdown. Note:"
)
QUESTION_PROMPT = "Quote the part of the clinical note that answers the question, or nothing. Question: {} Note:"
SENTIMENT_PROMPT = "Rate the tone of the clinical note from -1 (bad) to 1 (good). Return only the number. Note:"

# A thread-safe function from prompt to reply.
Client = Callable[[str], str]


class ModelError(RuntimeError):
    """Raised when too many prompts get no reply. Successful replies stay cached for the next run."""


@dataclass(frozen=True)
class LanguageModel:
    """A language model called through a user-supplied client.

    ``connect`` runs once in each of ``tasks`` Spark tasks (one per core by default), and each task makes up to
    ``calls_per_task`` concurrent calls. A call is tried up to ``attempts`` times with exponential backoff and
    then yields null, so that one note can't fail the job. ``max_failures`` consecutive failed prompts are
    treated as a service failure and fail the task. If more than ``max_failed_share`` of a job's prompts end up
    without a reply, the job fails before it overwrites any table. Replies are written in batches of about
    ``prompts_per_write`` prompts, so an interrupted job pays again for at most one batch.
    """

    name: str
    connect: Callable[[], Client]
    tasks: int | None = None
    calls_per_task: int = 4
    attempts: int = 3
    first_pause_seconds: float = 1.0
    max_failures: int = 20
    max_failed_share: float = 0.05
    prompts_per_write: int = 1_000_000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> LanguageModel:
        """Create a model from the ``connect`` function named in the Spark config as ``module:function``."""
        factory_path = spark.conf.get(CLIENT_CONFIG_KEY, None)
        if not factory_path:
            raise RuntimeError(
                f"Set {CLIENT_CONFIG_KEY} to the function that connects to your model."
            )
        return cls(factory_path, pkgutil.resolve_name(factory_path))

    def complete(self, prompts: DataFrame) -> DataFrame:
        """Replace the ``prompt`` column with the model's ``reply``."""

        def call_model(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            return self._ask_in_task(batches)

        # Mark the UDF nondeterministic, since Spark may evaluate a deterministic expression several times.
        reply = pandas_udf(call_model, "string").asNondeterministic()("prompt")
        n_partitions = (
            self.tasks or prompts.sparkSession.sparkContext.defaultParallelism
        )
        return (
            prompts.repartition(n_partitions).withColumn("reply", reply).drop("prompt")
        )

    def _ask_in_task(self, batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        client, consecutive_failures = self.connect(), 0
        pool = ThreadPoolExecutor(self.calls_per_task)
        try:
            for prompts in batches:
                replies = []
                for result in pool.map(
                    lambda prompt: self._ask_patiently(client, prompt), prompts
                ):
                    consecutive_failures = (
                        consecutive_failures + 1 if isinstance(result, Exception) else 0
                    )
                    if consecutive_failures >= self.max_failures:
                        raise RuntimeError(
                            f"{self.name} failed on {consecutive_failures} prompts in a row"
                        ) from result
                    replies.append(None if consecutive_failures else result)
                yield pd.Series(replies, dtype=object)
        finally:
            pool.shutdown(cancel_futures=True)

    def _ask_patiently(
        self, client: Client, prompt: str, attempt: int = 1
    ) -> str | Exception:
        try:
            return client(prompt)
        except Exception as error:
            if attempt >= self.attempts:
                return error
        time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
        return self._ask_patiently(client, prompt, attempt + 1)


def prompt_for(instruction: str = ABSTRACTION_PROMPT) -> Column:
    """Build a prompt from ``instruction`` and the full ``note_text``; null if the text is null."""
    return concat(lit(f"{instruction}\n\n"), "note_text")


def with_replies(
    notes: DataFrame,
    instructions: Mapping[str, str],
    model: LanguageModel,
    warehouse: Warehouse,
) -> DataFrame:
    """Add a column with the model's reply for each entry in ``instructions``.

    The reply is null if the note has no text or the call failed. Failed calls are retried on the next run.
    The counts of distinct, sent and failed prompts are reported in ``audit.model_calls``.
    """
    completions = warehouse.table(COMPLETIONS)

    def hash_prompt(prompt: Column) -> Column:
        return unhex(sha2(concat(lit(f"{model.name}\n"), prompt), 256))

    prompts = notes.select(
        explode(array(*map(prompt_for, instructions.values()))).alias("prompt")
    )
    prompts = prompts.dropna().withColumn("prompt_id", hash_prompt(col("prompt")))
    # Find pending prompts by hash to avoid shuffling the text of prompts that already have a cached reply.
    ids, n_prompts = materialize_with_metric(
        prompts.select("prompt_id").distinct(), count("*")
    )
    n_sent = n_prompts
    if completions.exists():
        ids, n_sent = materialize_with_metric(
            ids.join(completions.read(), "prompt_id", "left_anti"), count("*")
        )
        prompts = join_lookup(
            prompts, broadcast_if_small(ids), ["prompt_id"], "left_semi"
        )
    n_failed = n_sent
    with _split_into_batches(
        prompts.distinct(), math.ceil(n_sent / model.prompts_per_write)
    ) as batches:
        for batch in batches:
            completions.append(
                model.complete(batch).dropna().withColumn("model_name", lit(model.name))
            )
            n_failed -= completions.read_last_write().count()
    warehouse.report(
        CALL_REPORT, {"prompts": n_prompts, "sent": n_sent, "failed": n_failed}
    )
    if n_failed > model.max_failed_share * n_prompts:
        raise ModelError(
            f"{model.name} gave no reply to {n_failed} of {n_prompts} prompts."
        )

    for output_col, instruction in instructions.items():
        replies = completions.read().select("prompt_id", col("reply").alias(output_col))
        keyed_notes = notes.withColumn(
            "prompt_id", hash_prompt(prompt_for(instruction))
        )
        notes = join_lookup(keyed_notes, replies, ["prompt_id"]).drop("prompt_id")
    return notes


@contextmanager
def _split_into_batches(prompts: DataFrame, n_lots: int) -> Iterator[list[DataFrame]]:
    """Split ``prompts`` into roughly equal batches. They are written once, and each batch reads only its partition."""
    if n_lots <= 1:
        yield [prompts]
        return
    spark = prompts.sparkSession
    with hadoop.temporary_folder(spark, get_shared_folder(spark)) as folder:
        batched = prompts.withColumn(
            "lot", pmod(xxhash64("prompt_id"), lit(n_lots))
        ).hint("rebalance", "lot")
        batched.write.partitionBy("lot").parquet(f"{folder}/prompts")
        partition_dirs = hadoop.list_matching_names(spark, f"{folder}/prompts/lot=*")
        yield [
            spark.read.schema(prompts.schema).parquet(f"{folder}/prompts/{name}")
            for name in partition_dirs
        ]


def answer_question(
    notes: DataFrame, question: str, model: LanguageModel, warehouse: Warehouse
) -> DataFrame:
    """Return the model's ``answer`` to ``question`` and its sentiment score per note; null if missing or invalid."""
    instructions = {
        "answer": QUESTION_PROMPT.format(question),
        "tone": SENTIMENT_PROMPT,
    }
    sentiment = strict_number(strip_white_space(col("tone")))
    return with_replies(notes, instructions, model, warehouse).select(
        "note_id",
        lit(question).alias("question"),
        nullif(strip_white_space(col("answer")), lit("")).alias("answer"),
        when(sentiment.between(-1, 1), sentiment).alias("note_sentiment"),
        lit(model.name).alias("model_name"),
    )


def model_extractor(model: LanguageModel, warehouse: Warehouse) -> Extractor:
    """Build an extractor that calls ``model``, as a drop-in replacement for the rule-based extractor."""

    def extract(notes: DataFrame) -> DataFrame:
        notes_with_replies = with_replies(
            notes, {"_reply": ABSTRACTION_PROMPT}, model, warehouse
        )
        cleaned = notes_with_replies.withColumn(
            "_reply", strip_code_fences(col("_reply"))
        )
        return with_reply_fields(cleaned, "_reply").select(
            *notes.columns, *DISEASE_FIELDS
        )

    return extract
