"""Near-duplicate detection using the connected components of an exact Jaccard similarity join on word shingles.

Identical shingle sets are deduplicated before the join. Near duplicates are rare, so it is worth prefiltering on a
sample of the shingles: a set with too many shingles unique to it cannot reach the threshold and is pruned. The
remaining sets are joined by :mod:`cohortforge.llm.token_groups`. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    first,
    format_string,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)

from cohortforge.llm.arrays import split_batches
from cohortforge.llm.corpus import (
    Store,
    content_hash,
    materialize,
    scratch_space,
    text_or_empty,
)
from cohortforge.llm.shingles import shingle_sets
from cohortforge.llm.token_groups import (
    GROUP_SIZE,
    similar_set_components,
    similar_set_pairs,
)
from cohortforge.operators.joins import join_lookup

_BLOCK_BYTES = 512 * 1024
_PROFILE_SCHEMA = "doc_id bigint, row_key binary, set_key binary, n_shingles bigint, sample array<bigint>"


class SimilarPairs(NamedTuple):
    """Result of a similarity join.

    ``links`` contains the similar pairs: ``doc_id``, ``other_id``, ``n_shared`` and ``n_union``.
    ``copies`` maps each ``doc_id`` to the representative of its shingle set, ``represented_by``.
    """

    links: DataFrame
    copies: DataFrame


def find_near_duplicates(
    docs: DataFrame, n_words: int = 5, percent: int = 80, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` (in rows) for each input row.

    Two documents are linked if the Jaccard similarity of their shingles is at least ``percent``. ``component_id`` is
    the minimum id in the connected component, and is null only if all of its ids are null. Null texts and texts
    without words are never linked. Links depend only on the text, so sharing an id does not link rows. ``group_size``
    limits the work per task and does not affect the result. Repeated rows count as duplicates, texts are never
    truncated, other columns are ignored, and empty input produces empty output.
    """
    assignments = _assign_components(docs, n_words, percent, group_size)
    return assignments.select("doc_id", "n_shingles", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the minimum id in each component found by :func:`find_near_duplicates`.

    Null ids sort last, and a hash of the text breaks ties. Rows with the same id and text are deduplicated. All
    columns are preserved regardless of name, and empty input produces empty output.
    """
    representatives = _assign_components(docs, n_words, percent, GROUP_SIZE).filter(
        "leads"
    )
    rows = docs.select(_row_key(), struct("*").alias("row")).dropDuplicates(["row_key"])
    return rows.join(representatives, "row_key", "left_semi").select("row.*")


def find_similar_pairs(
    docs: DataFrame, n_words: int = 5, percent: int = 80, group_size: int = GROUP_SIZE
) -> SimilarPairs:
    """Return all pairs linked by :func:`find_near_duplicates`, representing each shingle set by its minimum id.

    The number of pairs is quadratic in the size of a near-duplicate cluster, so prefer components where possible.
    """
    with scratch_space(docs.sparkSession) as store:
        profiles, sets, candidates = _build_distinct_sets(docs, n_words, percent, store)
        links = similar_set_pairs(candidates, percent, store, group_size)
        for side in ("a", "b"):
            links = links.join(
                sets.select(
                    col("set_id").alias(side), col("leader").alias(f"{side}_leader")
                ),
                side,
            )
        min_id, max_id = (
            selector("a_leader", "b_leader")["doc_id"] for selector in (least, greatest)
        )
        links = links.select(
            min_id.alias("doc_id"), max_id.alias("other_id"), "n_shared", "n_union"
        )
        represented_by = coalesce("leader", _representative_sort_key())["doc_id"].alias(
            "represented_by"
        )
        copies = (
            profiles.drop("n_shingles")
            .join(sets, "set_key", "left")
            .select("doc_id", represented_by)
        )
        return SimilarPairs(materialize(links), materialize(copies))


def _row_key() -> Column:
    return content_hash(concat(format_string("%s:", "doc_id"), text_or_empty())).alias(
        "row_key"
    )


def _representative_sort_key() -> Column:
    """Build the sort key for choosing a group's representative, which is the row with the smallest key."""
    return struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row_key")


def _assign_components(
    docs: DataFrame, n_words: int, percent: int, group_size: int
) -> DataFrame:
    with scratch_space(docs.sparkSession) as store:
        profiles, sets, candidates = _build_distinct_sets(docs, n_words, percent, store)
        components = sets.join(
            similar_set_components(candidates, percent, store, group_size),
            "set_id",
            "left",
        )
        components = components.withColumn("component", coalesce("component", "set_id"))
        totals = components.groupBy("component").agg(
            F.min("leader").alias("leader"), F.sum("n_rows").alias("n_rows")
        )
        set_assignments = join_lookup(
            components.select("set_key", "component"), totals, ["component"], "inner"
        )
        representative = coalesce("leader", _representative_sort_key())
        assignments = profiles.join(set_assignments, "set_key", "left").select(
            "doc_id",
            "row_key",
            "n_shingles",
            representative["doc_id"].alias("component_id"),
            coalesce("n_rows", lit(1)).alias("component_size"),
            (representative["row_key"] == col("row_key")).alias("leads"),
        )
        return materialize(assignments)


def _build_distinct_sets(
    docs: DataFrame, n_words: int, percent: int, store: Store
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row profiles, the distinct non-empty shingle sets, and the ``tokens`` of the join candidates."""
    if n_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity must be from 1 to 100 percent."
        )
    texts = docs.select(col("doc_id").cast("bigint"), _row_key(), "text")
    profiles = texts.mapInArrow(
        partial(_profile_batches, n_words, percent), _PROFILE_SCHEMA
    )
    profiles = store(profiles.withColumn("row_number", monotonically_increasing_id()))
    distinct_sets = (
        profiles.filter("n_shingles > 0")
        .groupBy("set_key", "n_shingles")
        .agg(
            F.min("row_number").alias("set_id"),
            F.min(_representative_sort_key()).alias("leader"),
            count("*").alias("n_rows"),
            first("sample").alias("sample"),
        )
    )
    sets = store(distinct_sets.drop("sample"))
    candidates = store(
        _filter_candidate_sets(sets, distinct_sets, percent).select(
            "set_id", "leader.row_key"
        )
    )
    candidates = (
        texts.dropDuplicates(["row_key"])
        .join(candidates, "row_key")
        .select("set_id", "text")
    )
    return (
        profiles,
        sets,
        store(
            candidates.mapInArrow(
                partial(_shingle_batches, n_words),
                "set_id bigint, tokens array<bigint>",
            )
        ),
    )


def _filter_candidate_sets(
    sets: DataFrame, samples: DataFrame, percent: int
) -> DataFrame:
    """Drop the ``sets`` that have too many exclusive shingles to reach the similarity threshold.

    All samples cover the same hash range, so a shingle that occurs in only one sample is exclusive to that set.
    """
    by_shingle = samples.select(
        "set_id", explode_outer("sample").alias("shingle")
    ).groupBy("shingle")
    singletons = by_shingle.agg(
        F.min("set_id").alias("set_id"), count("*").alias("holders")
    ).filter("holders = 1")
    singleton_counts = singletons.groupBy("set_id").agg(count("shingle").alias("n_own"))
    return sets.join(singleton_counts, "set_id", "left").filter(
        f"100 * coalesce(n_own, 0) <= {100 - percent} * n_shingles"
    )


def _profile_batches(
    n_words: int, percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Profile each document, sampling its shingles at 1.5 times the mismatch rate that the threshold allows."""
    sample_limit = min(3 * (100 - percent) * 2**64 // 200, 2**64 - 1) - 2**63
    for block in split_batches(batches, "text", _BLOCK_BYTES):
        sets = shingle_sets(block["text"], n_words)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "row_key": block["row_key"],
                "set_key": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "n_shingles": [len(shingles) for shingles in sets],
                "sample": pa.array(
                    [shingles[shingles < sample_limit] for shingles in sets],
                    pa.list_(pa.int64()),
                ),
            }
        )


def _shingle_batches(
    n_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in split_batches(batches, "text", _BLOCK_BYTES):
        tokens = pa.array(shingle_sets(block["text"], n_words), pa.list_(pa.int64()))
        yield pa.record_batch({"set_id": block["set_id"], "tokens": tokens})
