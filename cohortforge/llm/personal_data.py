"""Personal data by bootstrapped contextual extraction, in built-in expressions only.

Identifiers that prove themselves by their format are the seeds. The words around any identifier-like string form
patterns, such as ``call me at _``. Patterns and strings make a bipartite graph that is scored back and forth: a
pattern is trusted for a kind if most strings in it are of that kind, and a string is trusted if trusted patterns
hold it. Newly trusted strings vouch for further patterns in the next generation. A pattern like ``the _`` holds
strings of every kind and is trusted for none. See Agichtein and Gravano, "Snowball" (2000).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    format_string,
    length,
    lit,
    lower,
    nullif,
    product,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
)

from cohortforge.functions.binding import let
from cohortforge.llm.corpus import (
    Store,
    content_hash,
    materialize,
    scratch_space,
    text_or_empty,
)
from cohortforge.llm.identifiers import CANDIDATE, FORMATS, find_mentions, looks_random
from cohortforge.operators.joins import join_lookup
from cohortforge.operators.rows import filter_not_null

DISCOVERED_PREFIX = "likely_"

_SPANS_TYPE = "array<struct<start: bigint, end: bigint, kind: string, by_format: boolean, covered: bigint>>"
_TOKEN_PATTERN = r"(?:[\p{L}\p{N}]++|[^\p{L}\p{N} ])"
_CHUNK_CHARACTERS = 256


@dataclass(frozen=True)
class BootstrapConfig:
    """How far trust spreads from the seeds.

    A pattern needs ``min_support`` distinct trusted strings, and patterns and strings need ``min_confidence``.
    Every step from the seeds multiplies confidence by ``damping``, and there are at most ``generations`` steps.
    """

    generations: int = 3
    min_support: int = 3
    min_confidence: float = 0.65
    damping: float = 0.95


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    trust: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Per row, ``doc_id`` and its ``spans`` in text order: ``start``, ``end``, ``kind`` and ``by_format``.

    E-mail and IP addresses, card and phone numbers are found ``by_format``, and may overlap. Further seeds are
    generated keys, of the kind ``secret``, and the optional ``seeds``, a table of known ``value`` and ``kind``. What
    patterns discover is of the kind ``likely_<kind>``, wherever that string occurs; between equally likely kinds the
    last in the alphabet wins. A null or empty text has no spans. Copies and repeated rows get the same spans but are
    one piece of evidence. Texts of any length are searched whole. Null ids stay null, other columns are ignored, and
    no rows give no rows.
    """
    found = _with_spans(docs.select("doc_id", "text"), seeds, trust)
    return found.select(
        "row.doc_id",
        transform("spans", lambda span: span.dropFields("covered")).alias("spans"),
    )


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    trust: BootstrapConfig = BootstrapConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """``docs`` with every span of :func:`find_personal_data` replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans become the placeholder of the first. A ``length_column`` gets the new text's length in
    characters. Rows without spans, those with a null text too, stay exactly as they are. All columns are handed on,
    whatever their names, and no rows give no rows.
    """
    has_spans = size("spans") > 0
    redacted = col("redacted")
    rows = _with_spans(docs, seeds, trust)
    rows = rows.withColumn(
        "redacted", when(has_spans, _replace_spans(col("row.text"), col("spans")))
    )
    row = col("row").withField("text", coalesce(redacted, "row.text"))
    if length_column:
        row = row.withField(
            length_column, coalesce(length(redacted), col("row")[length_column])
        )
    return rows.select(row.alias("row")).select("row.*")


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, trust: BootstrapConfig, store: Store
) -> DataFrame:
    """Score the graph of distinct ``pattern`` and ``value``; return the trusted ``value``, ``kind``, ``confidence``."""
    sizes = (
        edges.groupBy("pattern")
        .agg(count("*").alias("n_values"))
        .filter(col("n_values") >= trust.min_support)
    )
    edges = store(join_lookup(edges, sizes, ["pattern"], "inner"))
    trusted = seeds = store(
        _select_most_likely_kind(seeds.withColumn("confidence", lit(1.0)))
    )
    is_confident = col("confidence") >= trust.min_confidence
    # One imagined stranger per pattern keeps a few lucky hits from counting as certainty.
    precision = F.round(F.sum("confidence") / (F.max("n_values") + 1), 9)
    any_is_right = F.round(trust.damping * (1 - product(1 - col("confidence"))), 9)
    for _ in range(trust.generations):
        votes = edges.join(trusted, "value").groupBy("pattern", "kind")
        patterns = votes.agg(precision.alias("confidence"), count("*").alias("support"))
        patterns = patterns.filter(is_confident & (col("support") >= trust.min_support))
        held = join_lookup(edges, patterns, ["pattern"], "inner").groupBy(
            "value", "kind"
        )
        proposed = held.agg(any_is_right.alias("confidence")).filter(is_confident)
        trusted = store(_select_most_likely_kind(seeds.unionByName(proposed)))
    return trusted


def _with_spans(
    docs: DataFrame, given: DataFrame | None, trust: BootstrapConfig
) -> DataFrame:
    """Each ``row`` with its ``spans``. A span's ``covered`` is how far the spans before it reach."""
    by_format = col("kind") != CANDIDATE
    with scratch_space(docs.sparkSession) as store:
        mentions = store(find_mentions(docs))
        seed_kind = when(by_format, col("kind")).when(
            looks_random(col("value")), "secret"
        )
        seeds = mentions.select("value", seed_kind.alias("kind"))
        seeds = (
            seeds if given is None else seeds.unionByName(given.select("value", "kind"))
        )
        edges = mentions.select(
            explode(_context_patterns()).alias("pattern"), "value"
        ).distinct()
        trusted = propagate_trust(
            edges, filter_not_null(seeds, "value", "kind"), trust, store
        )

        prefix = when(
            (col("confidence") < 1) | col("kind").isin(*FORMATS), DISCOVERED_PREFIX
        ).otherwise("")
        added = mentions.filter(~by_format).drop("kind").join(trusted, "value")
        added = added.select(
            "text_key", "start", "end", concat(prefix, "kind"), lit(False)
        )
        spans = mentions.filter(by_format).select(
            "text_key", "start", "end", "kind", lit(True).alias("by_format")
        )
        in_text = Window.partitionBy("text_key").orderBy("start", "end", "kind")
        earlier = in_text.rowsBetween(Window.unboundedPreceding, -1)
        spans = spans.union(added).withColumn(
            "covered", coalesce(F.max("end").over(earlier), lit(0))
        )
        in_order = sort_array(collect_list(struct(*spans.drop("text_key").columns)))
        per_text = materialize(spans.groupBy("text_key").agg(in_order.alias("spans")))
    rows = docs.select(
        struct("*").alias("row"), content_hash(text_or_empty()).alias("text_key")
    )
    spans = coalesce("spans", array().cast(_SPANS_TYPE))
    return rows.join(per_text, "text_key", "left").select("row", spans.alias("spans"))


def _context_patterns() -> Column:
    """The patterns of a mention: its last one to three tokens before, its next two after, and one on each side."""
    before, after = (
        regexp_replace(lower(side), r"\s+", " ") for side in ("before", "after")
    )

    def leading(side: Column, n_tokens: int) -> Column:
        return nullif(
            regexp_extract(side, rf"\A(?: ?{_TOKEN_PATTERN}){{{n_tokens}}}", 0), lit("")
        )

    lefts = [reverse(leading(reverse(before), n_tokens)) for n_tokens in (1, 2, 3)]
    sides = [
        *((left, lit("")) for left in lefts),
        (lit(""), leading(after, 2)),
        (lefts[0], leading(after, 1)),
    ]
    patterns = array(*(concat(left, lit("\t"), right) for left, right in sides))
    return F.filter(patterns, lambda pattern: pattern.rlike(r"\p{L}"))


def _select_most_likely_kind(values: DataFrame) -> DataFrame:
    best = values.groupBy("value").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return best.select("value", "best.kind", "best.confidence")


def _replace_spans(text: Column, spans: Column) -> Column:
    """Taking a substring walks the text from its start, so the stretches are taken from short chunks instead."""

    def rebuild(chunks: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first, last = (
                floor(place / _CHUNK_CHARACTERS).cast("int") for place in (start, end)
            )
            around = concat_ws("", F.slice(chunks, first + 1, last - first + 1))
            return substr(
                around,
                (start % _CHUNK_CHARACTERS + 1).cast("int"),
                (end - start).cast("int"),
            )

        def up_to_end(span: Column) -> Column:
            replaced = format_string(
                "%s[%s]", between(span["covered"], span["start"]), upper(span["kind"])
            )
            return when(span["start"] >= span["covered"], replaced)

        return concat_ws(
            "",
            transform(spans, up_to_end),
            between(array_max(spans["end"]), length(text)),
        )

    return let(
        regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARACTERS}}}"), 0), rebuild
    )
