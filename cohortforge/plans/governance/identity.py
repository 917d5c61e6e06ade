"""Patient identity resolution across merged and duplicate registrations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, forall, when

from cohortforge.functions.text import folded
from cohortforge.operators.graph import connected_components, follow_pointers
from cohortforge.operators.joins import join_lookup
from cohortforge.operators.rows import filter_not_null

# Placeholders entered at registration when the real value is unknown.
PLACEHOLDER_PHONE = "555-000-0000"
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)


def resolve_survivor_ids(demographics: DataFrame) -> DataFrame:
    """Resolve each patient's merge chain to its final ``survivor_id``, with its ``hops`` and ``status``."""
    nodes = demographics.select(
        col("patient_id").alias("node"), col("merged_into").alias("pointer")
    )
    return follow_pointers(nodes).withColumnsRenamed(
        {"node": "patient_id", "end": "survivor_id"}
    )


def resolve_person_ids(demographics: DataFrame) -> DataFrame:
    """Return each registration with the minimum id (``person_id``) and size of its connected component."""
    members = connected_components(
        _build_merge_edges(demographics).union(
            _build_demographic_match_edges(demographics)
        )
    )
    sizes = members.groupBy(col("component").alias("person_id")).agg(
        (count("*") + 1).alias("registrations")
    )
    person_ids = demographics.join(
        members, col("patient_id") == col("node"), "left"
    ).select("patient_id", coalesce("component", "patient_id").alias("person_id"))
    return join_lookup(person_ids, sizes, ["person_id"]).fillna(1, ["registrations"])


def _build_merge_edges(demographics: DataFrame) -> DataFrame:
    merges = filter_not_null(
        demographics.select(
            col("patient_id").alias("a"), col("merged_into").alias("b")
        ),
        "b",
    )
    return join_lookup(
        merges, demographics.select(col("patient_id").alias("b")), ["b"], "left_semi"
    )


def _build_demographic_match_edges(demographics: DataFrame) -> DataFrame:
    """Build edges between registrations that match on birth date and phone, or on birth date and full name.

    Each registration is linked only to the minimum id in its group, which connects the group without generating
    all pairs.
    """
    phone = col("phone")
    names = array(folded("given_name"), folded("family_name"))
    match_keys = array(array(when(~phone.isin("", PLACEHOLDER_PHONE), phone)), names)
    complete_keys = F.filter(
        match_keys, lambda parts: forall(parts, lambda part: part.isNotNull())
    )
    patient_keys = demographics.filter(
        col("birth_date") != PLACEHOLDER_BIRTH_DATE
    ).select(
        col("patient_id").alias("a"),
        "birth_date",
        explode(complete_keys).alias("detail"),
    )
    groups = patient_keys.groupBy("birth_date", "detail").agg(
        F.min("a").alias("b"), count("*").alias("members")
    )
    return join_lookup(
        patient_keys, groups.filter("members > 1"), ["birth_date", "detail"], "inner"
    ).select("a", "b")
