"""Five-stage pipeline from raw documents to token ids. Each stage's output feeds the next.

A stage takes a session, the current documents and the source directory. All but the last preserve
the document schema; the last adds the token columns. See the operators for how they handle nulls,
duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm import bpe
from lapsewise.llm.contamination import drop_contaminated
from lapsewise.llm.execution import keep, working_tables
from lapsewise.llm.inputs import load_vocabulary, read_table
from lapsewise.llm.languages import filter_by_language_score, train_language_model
from lapsewise.llm.near_duplicates import drop_near_duplicates
from lapsewise.llm.personal_data import sanitise


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the labelled languages or contain no letters."""
    return filter_by_language_score(docs, train_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it, and recompute ``n_chars`` if present."""
    masked = sanitise(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the BPE token ``ids``, the token count ``n_tokens`` and the ``decoded`` text."""
    return bpe.round_trip(docs, load_vocabulary())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``sf_dir``, materializing each as Parquet in shared scratch storage."""
    *upstream_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir)
    with working_tables("corpus") as materialize:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep(last_stage(spark, docs, sf_dir), f"corpus-{last_name}")
