"""Exact Jaccard similarity self-join of token sets using a token-group matrix.

Similar sets are partitioned into groups of bounded size, and each group stores the union of its tokens. A query's
overlap with that union is an upper bound on its overlap with any member, so most groups can be pruned. See Li, Yu and
Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021).

Prefix filtering avoids a full scan of the matrix. With tokens ordered from rare to common, two similar sets must share
one of the first few tokens of each, their *probes*. Only groups that share a probe become candidate pairs, so
boilerplate present in a third of the corpus generates no candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cohortforge.llm.arrays import expand_counts
from cohortforge.llm.corpus import Store
from cohortforge.operators.graph import connected_components
from cohortforge.operators.joins import join_lookup

GROUP_SIZE = 256

# A set with more tokens than this counts as proportionally more than one member when sizing groups.
_TOKENS_PER_POSITION = 512
_VISITS_PER_BATCH = 32


class _Match(NamedTuple):
    """A query's id, the indices of the group members it matches, and its intersection and union size with each."""

    set_id: int
    places: np.ndarray
    overlaps: np.ndarray
    unions: np.ndarray


def similar_set_components(
    sets: DataFrame, percent: int, store: Store, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Map each linked ``set_id`` to ``component``, the minimum id in its connected component, omitting self-mappings.

    ``sets`` must have a unique ``set_id`` and sorted, distinct ``tokens``. Two sets are linked if their Jaccard
    similarity is at least ``percent`` percent. A *family* of similar sets is split into as many groups as needed.
    The first pass queries all sets against each family's first group. This resolves every pair with a member in such
    a group, and connects a large family of near-duplicates in linear time. The second pass compares the remaining
    sets with each other, skipping those that are already connected.
    """
    members = _group_by_home(sets, percent, store, group_size)
    components = connected_components(
        _find_links(members, sets, percent, store, first_groups_only=True)
    )

    remaining = members.filter("group.part > 0").drop("group")
    if not remaining.isEmpty():
        remaining = remaining.join(
            components.withColumnRenamed("node", "set_id"), "set_id", "left"
        )
        remaining = remaining.withColumn("component", coalesce("component", "set_id"))
        large_components = (
            remaining.groupBy("component").count().filter(col("count") >= group_size)
        )
        family = when(isnull("count"), _family_struct(col("home"), False)).otherwise(
            _family_struct(col("component"), True)
        )
        remaining = join_lookup(remaining, large_components, ["component"]).withColumn(
            "family", family
        )
        links = _find_links(
            store(_assign_groups(store(remaining), group_size)),
            sets,
            percent,
            store,
            first_groups_only=False,
        )
        if not links.isEmpty():
            components = connected_components(links.union(components))
    return components.withColumnRenamed("node", "set_id")


def similar_set_pairs(
    sets: DataFrame, percent: int, store: Store, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Return each similar pair of ``sets`` once, with ids ``a`` and ``b`` and sizes ``n_shared`` and ``n_union``."""
    members = _group_by_home(sets, percent, store, group_size)
    candidates = _with_visit_sets(
        _visits(members, percent, first_groups_only=False), members, sets, store
    )
    schema = "a bigint, b bigint, n_shared bigint, n_union bigint"
    return candidates.mapInArrow(partial(_visit_groups, _all_links, percent), schema)


def _group_by_home(
    sets: DataFrame, percent: int, store: Store, group_size: int
) -> DataFrame:
    with_probes = store(_build_probes(sets, percent))
    return store(
        _assign_groups(
            with_probes.withColumn("family", _family_struct(col("home"), False)),
            group_size,
        )
    )


def _build_probes(sets: DataFrame, percent: int) -> DataFrame:
    """Compute the prefix-filter ``probes`` of each set that could have a match.

    Also returns the set's ``size``, the number of tokens it has ``in_common`` with any other set, and its blocking key
    ``home``: the minimum id of any set containing one of its probes. Near-duplicates tend to share this key.
    """
    postings = sets.select(
        "set_id", F.size("tokens").cast("bigint").alias("size"), "tokens"
    )
    postings = postings.select("set_id", "size", explode("tokens").alias("token"))
    token_stats = postings.groupBy("token").agg(
        count("*").alias("holders"), F.min("set_id").alias("first_holder")
    )
    tokens_by_frequency = sort_array(
        collect_list(struct("holders", "token", "first_holder"))
    )
    # A set's postings are spread across partitions, so partial aggregation before the shuffle would not help.
    by_set = join_lookup(
        postings, token_stats.filter("holders > 1"), ["token"], "inner"
    ).repartition("set_id")
    shared_tokens = by_set.groupBy("set_id", "size").agg(
        tokens_by_frequency.alias("shared")
    )
    n_probes = (F.size("shared") - expr(f"({percent} * size + 99) DIV 100") + 1).cast(
        "int"
    )
    probes = F.slice("shared", 1, n_probes)
    return shared_tokens.filter(n_probes > 0).select(
        "set_id",
        "size",
        F.size("shared").cast("bigint").alias("in_common"),
        probes["token"].alias("probes"),
        array_min(probes["first_holder"]).alias("home"),
    )


def _family_struct(family_id: Column, is_connected: bool) -> Column:
    return struct(family_id.alias("name"), lit(is_connected).alias("is_connected"))


def _assign_groups(sets: DataFrame, group_size: int) -> DataFrame:
    """Add a ``group`` column holding each set's family and its hash bucket within that family, ``part``."""
    weight = F.sum(greatest(col("size") / _TOKENS_PER_POSITION, lit(1.0)))
    families = sets.groupBy("family").agg(
        least(ceil(weight / group_size), count("*")).alias("n_parts")
    )
    group = struct("family", pmod(xxhash64("set_id"), col("n_parts")).alias("part"))
    return (
        join_lookup(sets, families, ["family"], "inner")
        .withColumn("group", group)
        .drop("family", "n_parts")
    )


def _find_links(
    members: DataFrame,
    sets: DataFrame,
    percent: int,
    store: Store,
    first_groups_only: bool,
) -> DataFrame:
    """Return edges ``a``, ``b`` that preserve the connectivity of all matches between queries and candidate groups."""
    candidates = _with_visit_sets(
        _visits(members, percent, first_groups_only), members, sets, store
    )
    return store(
        candidates.mapInArrow(
            partial(_visit_groups, _spanning_links, percent), "a bigint, b bigint"
        )
    )


def _with_visit_sets(
    candidates: DataFrame, members: DataFrame, sets: DataFrame, store: Store
) -> DataFrame:
    """Join each candidate group pair to its ``queries`` and to the target group's ``sets`` and token ``union``."""
    member_sets = collect_list(struct("set_id", "tokens")).alias("sets")
    groups = members.join(sets, "set_id").groupBy("group").agg(member_sets)
    groups = store(
        groups.withColumn("union", sort_array(array_distinct(flatten("sets.tokens"))))
    )
    queries = groups.select(col("group").alias("asking"), col("sets").alias("queries"))
    return (
        candidates.join(queries, "asking")
        .join(groups, "group")
        .select("queries", "sets", "union")
    )


def _visits(members: DataFrame, percent: int, first_groups_only: bool) -> DataFrame:
    """Return the candidate pairs ("visits") of a query group, ``asking``, and a target ``group`` that may match it.

    The overlap of two sets is bounded by each one's ``reach``: its token count from their rarest common token onward.
    """
    probes = members.select(
        "group", "size", "in_common", posexplode("probes").alias("place", "token")
    )
    max_overlap = F.max(col("in_common") - col("place"))
    matrix = probes.groupBy("token", "group").agg(
        max_overlap.alias("reach"), F.min("size").alias("size")
    )
    queries = matrix.select("token", struct("group", "reach", "size").alias("query"))
    is_ordered_pair = col("query.group") <= col("group")
    if first_groups_only:
        candidates = join_lookup(
            queries, matrix.filter("group.part = 0"), ["token"], "inner"
        )
        candidates = candidates.filter(is_ordered_pair | (col("query.group.part") > 0))
    else:
        # Join at the family level first to prune pairs within a connected family before expanding to its groups.
        matrix = matrix.withColumn("family", col("group.family"))
        candidates = join_lookup(
            queries, matrix.select("token", "family").distinct(), ["token"], "inner"
        )
        candidates = candidates.filter(
            "family != query.group.family OR NOT family.is_connected"
        )
        candidates = join_lookup(
            candidates, matrix, ["token", "family"], "inner"
        ).filter(is_ordered_pair)
    can_match = expr(
        f"{100 + percent} * least(reach, query.reach) >= {percent} * (size + query.size)"
    )
    return (
        candidates.filter(can_match)
        .select(col("query.group").alias("asking"), "group")
        .distinct()
    )


def _visit_groups(
    report: Callable, percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify each candidate group pair and yield the rows that ``report`` builds from its member ids and matches."""
    candidates = (row for batch in batches for row in zip(*batch.columns))
    results = (
        report(members.values.field("set_id").to_numpy(), matches)
        for queries, members, token_union in candidates
        if (
            matches := _match_group(
                percent, queries.values, members.values, token_union.values.to_numpy()
            )
        )
    )
    while chunk := list(islice(results, _VISITS_PER_BATCH)):
        yield pa.record_batch(
            {str(i): column for i, column in enumerate(np.concatenate(chunk).T)}
        )


def _match_group(
    percent: int, queries: pa.Array, members: pa.Array, token_union: np.ndarray
) -> list[_Match]:
    """Prune queries by their overlap with the group's token union, then compare any that remain with each member."""
    candidate_queries = []
    for set_id, tokens in zip(
        queries.field("set_id").to_numpy(), np.asarray(queries.field("tokens"))
    ):
        token_idx = np.minimum(
            np.searchsorted(token_union, tokens), len(token_union) - 1
        )
        token_idx = token_idx[token_union[token_idx] == tokens]
        if 100 * len(token_idx) >= percent * len(tokens):
            candidate_queries.append((set_id, len(tokens), token_idx))
    if not candidate_queries:
        return []

    sizes = members.field("tokens").value_lengths().to_numpy().astype(np.int64)
    matrix = np.zeros((len(token_union), len(members)), bool)
    matrix[
        np.searchsorted(token_union, members.field("tokens").flatten().to_numpy()),
        expand_counts(sizes)[0],
    ] = True
    matches = []
    for set_id, size, token_idx in candidate_queries:
        overlaps = np.count_nonzero(matrix[token_idx], axis=0)
        union_sizes = size + sizes - overlaps
        match_idx = np.flatnonzero(100 * overlaps >= percent * union_sizes)
        matches.append(
            _Match(set_id, match_idx, overlaps[match_idx], union_sizes[match_idx])
        )
    return matches


def _spanning_links(member_ids: np.ndarray, matches: list[_Match]) -> np.ndarray:
    """Link each set in a group pair to the minimum id of its local component, producing fewer edges than sets."""
    ids = np.concatenate([member_ids, [match.set_id for match in matches]])
    component_ids = ids.copy()
    for query_idx, match in enumerate(matches, start=len(member_ids)):
        merged_ids = np.unique(component_ids[np.append(match.places, query_idx)])
        component_ids[np.isin(component_ids, merged_ids)] = merged_ids[0]
    return np.unique(
        np.column_stack([ids, component_ids])[ids != component_ids], axis=0
    )


def _all_links(member_ids: np.ndarray, matches: list[_Match]) -> np.ndarray:
    """Return every matching pair. Pairs within one group are found in both directions, so keep only ``a < b``."""
    columns = (
        [np.full(len(indices), set_id), member_ids[indices], *sizes]
        for set_id, indices, *sizes in matches
    )
    links = np.concatenate(list(map(np.column_stack, columns)))
    return (
        links[links[:, 0] < links[:, 1]] if matches[0].set_id in member_ids else links
    )
