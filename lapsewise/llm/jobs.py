"""Jobs that run each corpus operator over the full tables in a source directory.

The directory contains ``documents.parquet`` (doc_id, text, lang) and, where needed,
``benchmark.parquet`` (item_id, text) and ``embeddings.parquet`` (vec_id, embedding, label). Every
job returns one row per document or vector. Long outputs are returned as SHA-256 digests, which
makes the results cheap to store and to compare between runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm import bpe, credentials, languages, likelihood, personal_data
from lapsewise.llm.contamination import flag_contaminated
from lapsewise.llm.embeddings import near_duplicate_vectors
from lapsewise.llm.inputs import load_vocabulary, read_table
from lapsewise.llm.near_duplicates import near_duplicate_classes
from lapsewise.llm.sharding import assign_shards
from lapsewise.llm.spans import format_spans
from lapsewise.llm.substrings import remove_repeated_passages


def token_round_trip(
    spark: SparkSession, source: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode each text with BPE and decode it again.

    Returns the token count, a digest of the token ids as little-endian 32-bit integers, and a
    digest of the decoded text.
    """
    decoded = bpe.round_trip(
        read_table(spark, source), load_vocabulary(vocabulary), packed=True
    )
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(
    spark: SparkSession, source: str, window_words: int = 20
) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence.

    Returns the total and removed word counts, a digest of the remaining words joined by single
    spaces, and the number of removed passages.
    """
    deduplicated = remove_repeated_passages(read_table(spark, source), window_words)
    single_spaced = F.regexp_replace("kept_text", r"[ \t-\r]{2,}|[\t-\r]", " ")
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.coalesce(F.trim(single_spaced), F.lit("")), 256).alias("kept_sha256"),
        F.size("removed").cast("long").alias("n_intervals"),
    )


def leaked_credentials(spark: SparkSession, source: str) -> DataFrame:
    """Detect secrets and their associated identifiers and endpoints.

    Returns counts and a digest of the standalone findings. ``spans`` lists those findings plus
    any weak findings that are linked to a complementary part of a credential.
    """
    strong_kinds = [
        detector.kind for detector in credentials.DETECTORS if not detector.weak
    ]
    scanned = credentials.scan_for_credentials(read_table(spark, source))
    return scanned.select("doc_id", *_span_summary(F.col("findings"), strong_kinds))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a benchmark item, with the match count and matched item ids."""
    flagged = flag_contaminated(
        read_table(spark, source), read_table(spark, source, "benchmark")
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_matches"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "matched_items"
        ),
        F.array_min("matches.distance").alias("min_edit_distance"),
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Detect personal data (PII) and terms that would allow re-identification after masking.

    Returns counts and a digest of the entities. ``spans`` lists the entities, then the terms.
    """
    entity_kinds = [kind.name for kind in personal_data.ENTITY_KINDS]
    annotated = personal_data.find_personal_data(read_table(spark, source))
    all_kinds = [*entity_kinds, personal_data.GENERALISED, personal_data.REMOVED]
    spans_by_kind = F.concat(
        *(_filter_spans_by_kind(F.col("spans"), [kind]) for kind in all_kinds)
    )
    document_spans = annotated.select("doc_id", spans_by_kind.alias("listed"))
    return document_spans.select(
        "doc_id", *_span_summary(F.col("listed"), entity_kinds)
    )


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Group documents that share at least 75% of their five-word shingles."""
    return near_duplicate_classes(read_table(spark, source))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    documents = read_table(spark, source).withColumn(
        "held_out", (checksum % 3).eqNullSafe(1)
    )
    model = languages.train_language_model(documents.filter("NOT held_out"))
    predictions = languages.identify_languages(documents, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def balanced_shards(spark: SparkSession, source: str, shards: int = 40) -> DataFrame:
    """Assign documents to shards balanced by bytes, tokens and rows, and checksum each text.

    ``law`` names the primary balancing metric. ``grown_shard`` is null, because adding a shard
    requires repacking all of them.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    documents = read_table(spark, source).withColumn("text_crc32", checksum)
    return assign_shards(documents, shards, carry=["doc_id", "text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def pseudo_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Train a masked language model on all documents and use it to score each one."""
    documents = read_table(spark, source)
    scored = likelihood.score_documents(documents, likelihood.train_model(documents))
    return scored.select("doc_id", "n_tokens", "log_likelihood", "perplexity")


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Group vectors with the same label and a cosine similarity of at least 0.93."""
    return near_duplicate_vectors(read_table(spark, source, "embeddings"))


def _filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def _span_summary(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    counts = [
        F.size(_filter_spans_by_kind(spans, [k])).cast("long").alias(f"n_{k}")
        for k in base_kinds
    ]
    digest = F.sha2(format_spans(_filter_spans_by_kind(spans, base_kinds)), 256)
    return [*counts, digest.alias("base_sha256"), format_spans(spans).alias("spans")]
