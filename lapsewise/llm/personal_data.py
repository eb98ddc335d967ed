"""Information-theoretic redaction of personal data (PII), using only built-in Spark functions.

Masking an address is not enough if a co-occurring word reveals it. Following Sánchez and Batet, a
term t discloses a protected entity e if it carries at least 1/alpha of the entity's information:

    PMI(e, t) = log p(e | t) / p(e)   >=   -log p(e) / alpha

Probabilities are document frequencies: p(e) is the fraction of rows containing the entity, and
p(e | t) is that fraction among rows containing the term, at any distance. Every entity is masked.
In documents containing it, each disclosing term is generalised to a short prefix (its stem), or
removed if the stem would still disclose the entity.

Only term counts are aggregated over all documents. Everything else runs once per distinct text
containing an entity. Both sides of each join on a term or entity are materialised first, so Spark
can split skewed partitions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.columns import unique_column_name, text_digest
from lapsewise.llm.execution import Store, keep, working_tables
from lapsewise.llm.spans import let, matches, replace_spans, running, with_text_slicer

GENERALISED, REMOVED = "generalised", "removed"

_ALPHANUMERIC = r"[\p{L}\p{M}\p{N}]"
_TERM = f"{_ALPHANUMERIC}++"
_STEM_LENGTH = 2
_SPANS_TYPE = "array<struct<start:int,end:int,kind:string,replacement:string>>"


class EntityKind(NamedTuple):
    """Detection rule for one entity kind. The ``cue`` prefilter occurs in every ``pattern`` match.

    ``identity`` normalises a match to its canonical form, or to null if it is not a valid entity.
    """

    name: str
    pattern: str
    cue: str
    identity: Callable[[Column], Column]


def _validate_ip_address(value: Column) -> Column:
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return F.when(value.rlike(rf"^{octet}\.{octet}\.{octet}\.{octet}\z"), value)


def _normalize_card_number(value: Column) -> Column:
    def validate(digits: Column) -> Column:
        def add_luhn_digit(acc: Column, pos_from_right: Column) -> Column:
            weighted = F.substring(digits, -pos_from_right, 1).cast("int") * (
                2 - pos_from_right % 2
            )
            return acc + F.when(weighted > 9, weighted - 9).otherwise(weighted)

        luhn_sum = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_luhn_digit
        )
        return F.when(
            F.length(digits).between(16, 19), F.when(luhn_sum % 10 == 0, digits)
        )

    return let(F.regexp_replace(value, "[^0-9]", ""), validate)


def _normalize_phone_number(value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return let(digits, lambda number: F.when(F.length(number).between(8, 15), number))


# The patterns are possessive and match only at the start of a run or the end of the previous match.
# They match the same text as their greedy forms, but in linear time and without recursion on very
# long runs.
ENTITY_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"@[A-Za-z0-9-]++\.",
        F.lower,
    ),
    EntityKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"\.[0-9]++\.[0-9]++\.[0-9]",
        _validate_ip_address,
    ),
    EntityKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        r"[0-9](?:[ -]?[0-9]){15}",
        _normalize_card_number,
    ),
    EntityKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9][ ().0-9-]{7}",
        _normalize_phone_number,
    ),
)


@dataclass(frozen=True)
class RedactionPolicy:
    """The entities to protect and the thresholds for redacting related terms.

    With ``alpha`` set to 1, only terms that never occur without the entity disclose it; higher
    values are stricter. A term and an entity must co-occur in at least ``min_texts`` distinct texts,
    or any rare word would appear to disclose an entity after a single co-occurrence. ``protected``
    lists additional entities, such as names or diagnoses.
    """

    alpha: float = 1.25
    min_texts: int = 2
    protected: Sequence[str] = ()

    @property
    def kinds(self) -> tuple[EntityKind, ...]:
        """The built-in entity kinds, plus one for the ``protected`` list if it is not empty."""
        if not self.protected:
            return ENTITY_KINDS
        alternatives = "|".join(
            map(re.escape, sorted(self.protected, key=len, reverse=True))
        )
        pattern = f"(?iu)(?<!{_ALPHANUMERIC})(?:{alternatives})(?!{_ALPHANUMERIC})"
        return *ENTITY_KINDS, EntityKind("protected", pattern, pattern, F.lower)


def find_personal_data(
    documents: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    text_column: str = "text",
    output_column: str = "spans",
) -> DataFrame:
    """Add the spans to redact as ``output_column``, replacing any existing column of that name.

    A span has ``start`` and an exclusive ``end`` in code points, a ``kind`` and a
    ``replacement``. The kind is the entity kind, or ``generalised`` or ``removed`` for a term.
    Spans are sorted by start. Entities of different kinds may overlap; term spans never overlap.

    Only the text column is read. Null texts, empty texts and texts without entities have no spans.
    Duplicate rows are preserved and get the same spans; they all count towards the probabilities,
    but only once towards ``min_texts``. The threshold is inclusive. Empty input gives empty output.
    """
    text = F.col(text_column)
    # This cheap prefilter rules out nearly all texts, which then skip the shuffle.
    is_candidate = F.lit(False)
    for kind in policy.kinds:
        is_candidate |= F.coalesce(text.rlike(kind.cue), F.lit(False))
    candidates = documents.filter(is_candidate)

    with working_tables("personal-data") as store:
        entity_texts = _find_texts_with_entities(
            candidates.select(text.alias("text")), policy, store
        )
        disclosures = _find_disclosures(
            entity_texts, documents.select(text.alias("text")), policy, store
        )
        term_spans = _find_disclosing_term_spans(entity_texts, disclosures, store)
        spans = _combine_sorted_spans(F.col("entities"), F.coalesce("terms", F.array()))
        text_spans = entity_texts.join(term_spans, "digest", "left").select(
            "digest", spans.alias("spans")
        )
        text_spans = keep(text_spans, "personal-data")

    digest_column = unique_column_name(documents, "digest")
    spans_column = unique_column_name(documents, f"found_{output_column}")
    annotated = candidates.join(
        text_spans.toDF(digest_column, spans_column),
        text_digest(text) == F.col(digest_column),
        "left",
    )
    empty_spans = F.array().cast(_SPANS_TYPE)
    annotated = annotated.withColumn(
        output_column, F.coalesce(spans_column, empty_spans)
    ).drop(digest_column, spans_column)
    return annotated.union(
        documents.filter(~is_candidate).withColumn(output_column, empty_spans)
    )


def sanitise(
    documents: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    text_column: str = "text",
) -> DataFrame:
    """Redact the spans found by ``find_personal_data``, preserving all rows and other columns.

    Overlapping entities merge into one mask. Texts without spans, including nulls, are unchanged.
    """
    spans_column = unique_column_name(documents, "spans")
    annotated = find_personal_data(documents, policy, text_column, spans_column)
    redacted = replace_spans(F.col(text_column), F.col(spans_column))
    return annotated.withColumn(text_column, redacted).drop(spans_column)


def _find_texts_with_entities(
    candidates: DataFrame, policy: RedactionPolicy, store: Store
) -> DataFrame:
    """Return each distinct text that has ``entities``, with its ``digest`` and ``copies`` count."""
    text = F.col("text")

    def extract_entities(kind: EntityKind) -> Column:
        def to_entity_span(match: Column) -> Column:
            entity = F.concat(F.lit(f"{kind.name}:"), kind.identity(match["value"]))
            span = match.dropFields("value").withField("kind", F.lit(kind.name))
            return span.withField("entity", entity)

        spans = F.transform(matches(text, kind.pattern), to_entity_span)
        valid_spans = F.filter(spans, lambda match: match["entity"].isNotNull())
        return F.when(text.rlike(kind.cue), valid_spans).otherwise(F.array())

    distinct = candidates.groupBy("text").agg(F.count("*").alias("copies"))
    entities = F.concat(*map(extract_entities, policy.kinds))
    scanned = store(
        distinct.withColumns({"digest": text_digest(text), "entities": entities})
    )
    return scanned.filter(F.size("entities") > 0)


def _stem(term: Column) -> Column:
    """Generalise a term to its prefix followed by ``*``."""
    return F.concat(F.substring(term, 1, _STEM_LENGTH), F.lit("*"))


def _terms_and_stems(text: Column) -> Column:
    distinct_terms = F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_TERM), 0)
    )
    return let(
        distinct_terms,
        lambda terms: F.concat(terms, F.array_distinct(F.transform(terms, _stem))),
    )


def _find_disclosures(
    entity_texts: DataFrame, corpus: DataFrame, policy: RedactionPolicy, store: Store
) -> DataFrame:
    """Return the (``entity``, ``term``) pairs in which the term or stem discloses the entity."""
    mentions = store(entity_texts.select("digest", "copies", _explode_entities()))
    entity_counts = store(_find_recurring_entities(mentions, policy))
    recurring = store(
        mentions.join(entity_counts, "entity", "left_semi")
        .groupBy("digest")
        .agg(F.collect_list("entity").alias("recurring"))
    )
    cooccurrences = store(
        entity_texts.join(recurring, "digest")
        .select(
            "copies",
            "recurring",
            F.explode(_terms_and_stems(F.col("text"))).alias("term"),
        )
        .select("copies", "term", F.explode("recurring").alias("entity"))
        .groupBy("entity", "term")
        .agg(F.sum("copies").alias("together"), F.count("*").alias("texts"))
        .filter(F.col("texts") >= policy.min_texts)
    )
    terms = corpus.select(F.explode(_terms_and_stems(F.col("text"))).alias("term"))
    term_counts = store(terms.groupBy("term").agg(F.count("*").alias("term_rows")))

    information = -F.log2(F.col("entity_rows") / max(corpus.count(), 1))
    pmi = F.log2(F.col("together") / F.col("term_rows")) + information
    pair_stats = store(cooccurrences.join(term_counts, "term")).join(
        entity_counts, "entity"
    )
    is_disclosing = (pmi > 0) & (pmi >= information / policy.alpha)
    return store(pair_stats.filter(is_disclosing).select("entity", "term"))


def _find_recurring_entities(mentions: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each ``entity`` found in at least ``min_texts`` texts, with its ``entity_rows`` count.

    Entities found in exactly the same texts have the same disclosing terms, so only one is kept.
    This avoids a cross product between a list of addresses and all of its own words.
    """
    fingerprint = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "digest")) for seed in range(2))
    )
    return (
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("entity_rows"),
            F.count("*").alias("texts"),
            fingerprint.alias("fingerprint"),
        )
        .filter(F.col("texts") >= policy.min_texts)
        .groupBy("fingerprint", "entity_rows")
        .agg(F.min("entity").alias("entity"))
        .drop("fingerprint")
    )


def _explode_entities() -> Column:
    return F.explode(F.array_distinct("entities.entity")).alias("entity")


def _find_disclosing_term_spans(
    entity_texts: DataFrame, disclosures: DataFrame, store: Store
) -> DataFrame:
    """Return, per ``digest``, the spans of all ``terms`` that disclose an entity in that text."""
    stems = disclosures.select(
        "entity", F.col("term").alias("stem"), F.lit(True).alias("too")
    )
    with_stems = store(
        disclosures.withColumn("stem", _stem(F.col("term"))).join(
            stems, ["entity", "stem"], "left"
        )
    )
    disclosed_entities = store(with_stems.select("entity").distinct())
    mentions = store(
        entity_texts.select("digest", _explode_entities()).join(
            disclosed_entities, "entity"
        )
    )
    occurrences = (
        entity_texts.join(mentions, "digest", "left_semi")
        .select("digest", F.inline(matches(F.col("text"), _TERM)))
        .groupBy("digest", F.lower("value").alias("term"))
        .agg(F.collect_list(F.struct("start", "end")).alias("places"))
    )
    occurrences = store(occurrences)
    should_remove = F.col("too").isNotNull() | (F.length("term") <= _STEM_LENGTH)
    disclosing_terms = (
        occurrences.select("digest", "term")
        .join(with_stems, "term")
        .join(mentions, ["digest", "entity"], "left_semi")
        .groupBy("digest", "term")
        .agg(F.bool_or(should_remove).alias("goes"))
    )
    kind = F.when(F.col("goes"), REMOVED).otherwise(GENERALISED)
    replacement = F.when(F.col("goes"), "[REMOVED]").otherwise(_stem(F.col("term")))
    span = F.struct(
        "start", "end", kind.alias("kind"), replacement.alias("replacement")
    )
    positions = disclosing_terms.join(occurrences, ["digest", "term"]).select(
        "*", F.inline("places")
    )
    return positions.groupBy("digest").agg(F.collect_list(span).alias("terms"))


def _combine_sorted_spans(entities: Column, terms: Column) -> Column:
    """Combine entity and term spans, sorted by start, dropping terms that overlap an entity."""

    def add_mask(entity: Column) -> Column:
        mask = F.concat(F.lit("["), F.upper(entity["kind"]), F.lit("]"))
        return entity.dropFields("entity").withField("replacement", mask)

    def drop_overlapping_terms(spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            prev_end = F.get(max_ends, index - 1)
            next_start = F.get(spans, index + 1)["start"]
            overlaps = F.coalesce(
                (prev_end > span["start"]) | (next_start < span["end"]), F.lit(False)
            )
            return ~(overlaps & span["kind"].isin(GENERALISED, REMOVED))

        return F.filter(spans, should_keep)

    return let(
        F.sort_array(F.concat(F.transform(entities, add_mask), terms)),
        lambda spans: let(
            running(spans["end"], F.greatest),
            lambda max_ends: drop_overlapping_terms(spans, max_ends),
        ),
    ).cast(_SPANS_TYPE)
