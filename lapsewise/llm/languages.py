"""Language identification using Ziv-Merhav cross-parsing.

Each language has an exemplar text, stored as a suffix automaton. A document is parsed greedily from
left to right into the longest phrases that occur in the exemplar. Encoding a phrase's position
takes log2(exemplar length) bits, so the phrase count, scaled by that cost, estimates the
document's cross entropy. The predicted language is the one that needs the fewest bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    ranges,
    make_struct_array,
)
from lapsewise.llm.columns import with_struct_fields
from lapsewise.llm.execution import (
    limit_arrow_batch_size,
    broadcast_model,
    make_text_udf,
)
from lapsewise.llm.words import LETTERS, TokenizedTexts, normalize_texts
from lapsewise.operators.frames import create_local_df

UNDETERMINED = "und"
# Limits the size of the broadcast model. Each language takes about 14 bytes per exemplar byte.
MAX_LANGUAGES = 256

# Texts are parsed in chunks of this many bytes, vectorized across all chunks in a batch.
_CHUNK_BYTES = 512
_SPACE = ord(" ")


@dataclass(frozen=True)
class SuffixAutomaton:
    """Recognises the substrings of an exemplar text.

    The transitions of all states are interleaved in one table. A state is an offset into it, with
    0 as the initial state. Its transition on a byte is ``table[state + byte]``: the next state
    times 256, plus the byte itself as a check that the entry belongs to this state.
    """

    table: np.ndarray
    exemplar_bytes: int

    @classmethod
    def of(cls, exemplar: bytes) -> SuffixAutomaton:
        """Build the automaton in time and space linear in the exemplar length."""
        transitions = _build_suffix_transitions(exemplar)
        offsets, occupied, offset = [], set(), 0
        for state in transitions:
            while any(offset + byte in occupied for byte in state):
                offset += 1
            occupied.update(offset + byte for byte in state)
            offsets.append(offset)
            offset += 1
        table = np.zeros(offset + 256, np.uint32)
        for offset, state in zip(offsets, transitions):
            for byte, target in state.items():
                table[offset + byte] = offsets[target] << 8 | byte
        return cls(table, len(exemplar))

    def count_phrases(self, chunks: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each column of bytes, ignoring trailing zero padding.

        A byte that does not occur in the exemplar counts as a separate phrase.
        """
        byte_values = np.arange(256)
        dead_state = len(self.table) - 256
        restart_states = np.where(
            self.table[:256] & 255 == byte_values, self.table[:256] >> 8, dead_state
        )
        states = np.full(chunks.shape[1], dead_state, np.uint32)
        phrase_counts = np.zeros(chunks.shape[1], np.uint16)
        for input_bytes in chunks:
            transitions = self.table.take(states + input_bytes)
            is_mismatch = (transitions.astype(np.uint8) != input_bytes) & (
                input_bytes != 0
            )
            phrase_counts += is_mismatch
            states = np.where(
                is_mismatch, restart_states.take(input_bytes), transitions >> 8
            )
        return phrase_counts


def _build_suffix_transitions(exemplar: bytes) -> list[dict[int, int]]:
    """Build each state's transitions using the online construction of Blumer et al."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in exemplar:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions


def _chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each text's lower-cased, space-prefixed words into rows of ``_CHUNK_BYTES`` bytes.

    Returns the zero-padded chunks and the index of the text that each chunk belongs to.
    """
    words = TokenizedTexts.of(normalize_texts(texts), LETTERS)
    keep_mask = np.frombuffer(words.data.translate(LETTERS), bool).copy()
    data = np.frombuffer(words.data, np.uint8).copy()
    data[words.starts - 1], keep_mask[words.starts - 1] = _SPACE, True
    lengths = np.diff(lengths_to_offsets(words.ends - words.starts + 1)[words.offsets])
    counts = -(-lengths // _CHUNK_BYTES)
    text_idx = parent_indices(counts)
    remaining = (
        lengths[text_idx]
        - (np.arange(len(text_idx)) - lengths_to_offsets(counts)[text_idx])
        * _CHUNK_BYTES
    )
    chunks = np.zeros((len(text_idx), _CHUNK_BYTES), np.uint8)
    chunks[np.arange(_CHUNK_BYTES) < remaining[:, None]] = data[keep_mask]
    return chunks, text_idx


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one suffix automaton per language, sorted by language name."""

    automata: dict[str, SuffixAutomaton]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the ``lang_pred`` and ``score`` for each text."""
        if not self.automata:
            return make_struct_array(
                lang_pred=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
            )
        chunks, text_idx = _chunk_texts(texts)
        columns = np.ascontiguousarray(chunks.T)
        lengths = np.bincount(text_idx, np.count_nonzero(chunks, axis=1), len(texts))
        automata = self.automata.values()
        counts_per_chunk = (automaton.count_phrases(columns) for automaton in automata)
        phrase_counts = np.array(
            [np.bincount(text_idx, counts, len(texts)) for counts in counts_per_chunk]
        )
        bits = phrase_counts * np.array(
            [[math.log2(a.exemplar_bytes + 256)] for a in automata]
        )
        best_idx = bits.argmin(axis=0)
        confidence = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
        match_ratio = 1 - phrase_counts[best_idx, np.arange(len(texts))] / np.maximum(
            lengths, 1
        )
        has_letter = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False)
        languages = pa.array([*self.automata])
        return make_struct_array(
            lang_pred=pc.if_else(has_letter, languages.take(best_idx), UNDETERMINED),
            score=pc.if_else(has_letter, confidence * match_ratio, 0.0),
        )


def train_language_model(
    training_data: DataFrame,
    sample_rows: int = 500,
    exemplar_bytes: int = 200_000,
    language_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Build an automaton for each language, one task each, from a bounded sample of its texts.

    The sample is the ``sample_rows`` distinct texts with the smallest hashes, so duplicates and row
    order do not affect it. Their chunks fill an exemplar of ``exemplar_bytes`` in round-robin
    order, so a very long text cannot dominate. Rows with a null language or no letters are
    ignored. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    examples = training_data.select(
        F.col(language_column).cast("string").alias("language"),
        F.make_valid_utf8(text_column).alias("text"),
    ).filter(F.col("language").isNotNull() & _has_letter("text"))
    examples = examples.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    distinct_counts = examples.groupBy("language").agg(F.approx_count_distinct("draw"))
    rates = [
        (name, 2 * sample_rows / count)
        for name, count in distinct_counts.take(MAX_LANGUAGES + 1)
    ]
    if len(rates) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} holds more than {MAX_LANGUAGES} languages")

    def build_automaton(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = np.empty((0, _CHUNK_BYTES), np.uint8)
        sort_keys = np.empty(0)
        for batch in batches:
            batch_chunks, batch_keys = _interleave_chunks(batch)
            chunks = np.vstack([chunks, batch_chunks])
            sort_keys = np.append(sort_keys, batch_keys)
            order = np.argsort(sort_keys)
            order = order[
                lengths_to_offsets(np.count_nonzero(chunks, axis=1)[order])[:-1]
                < exemplar_bytes
            ]
            chunks = chunks[order]
            sort_keys = sort_keys[order]
        automaton = SuffixAutomaton.of(chunks[chunks != 0][:exemplar_bytes].tobytes())
        columns = {
            "table": [automaton.table.tobytes()],
            "size": [automaton.exemplar_bytes],
        }
        yield pa.record_batch({"language": batch["language"][:1], **columns})

    limit_arrow_batch_size(training_data.sparkSession)
    rates = F.broadcast(
        create_local_df(
            training_data.sparkSession, rates, "language string, rate double"
        )
    )
    automata = (
        examples.join(rates, "language")
        .filter("draw <= rate")
        .distinct()
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("language").orderBy("draw"))
        )
        .filter(F.col("rank") <= sample_rows)
        .groupBy("language")
        .applyInArrow(build_automaton, "language string, table binary, size long")
    )
    return LanguageModel(
        {
            language: SuffixAutomaton(np.frombuffer(table, np.uint32), size)
            for language, table, size in sorted(automata.collect())
        }
    )


def _interleave_chunks(sample: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the text chunks and the sort keys that interleave them in round-robin order.

    Each text contributes one chunk per round, from a pseudo-random position. ``draw`` breaks ties.
    """
    chunks, text_idx = _chunk_texts(sample["text"])
    positions = ranges(0, np.bincount(text_idx))
    permutation = np.lexsort([mix64(positions.view(np.uint64)), text_idx])
    return chunks[permutation], positions + sample["draw"].to_numpy()[text_idx]


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns, using each document's full text.

    The score, from 0 to 1, is the predicted language's normalized probability times the fraction
    of bytes that continue a phrase. It is low if languages tie or none of them matches well.

    Only the text column is read. Ties go to the first language by name. Null texts and texts with
    no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Rows are scored independently, so duplicates are preserved and empty input returns no rows.
    """
    return with_struct_fields(
        documents, _predict_language(documents, model, text_column)
    )


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.25,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``identify_languages`` scores above ``min_score``, unchanged.

    A model with no languages cannot produce meaningful scores, so in that case only null texts
    and texts with no letters are dropped.
    """
    if not model.automata:
        return documents.filter(_has_letter(text_column))
    return documents.filter(
        _predict_language(documents, model, text_column)["score"] > min_score
    )


def _has_letter(text_column: str) -> Column:
    return F.col(text_column).rlike(r"\p{L}")


def _predict_language(
    documents: DataFrame, model: LanguageModel, text_column: str
) -> Column:
    spark = documents.sparkSession
    model_bc = broadcast_model(spark, model)
    return_type = "lang_pred string, score double"
    return make_text_udf(
        spark, lambda texts: model_bc.value.predict(texts), return_type
    )(text_column)
