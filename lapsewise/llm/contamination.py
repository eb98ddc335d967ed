"""Detect documents that contain an exact or approximate match of a benchmark item.

Any item-sized window of a document is a potential match. The CGK index in ``cgk`` generates
candidate windows for each item, which are verified by exact word-level edit distance. The index is
broadcast one benchmark block at a time, so searching only scans the corpus. With a single block,
documents are not shuffled. With more, matches are materialized and joined back to the documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    ranges,
    make_struct_array,
    run_start_mask,
)
from lapsewise.llm.cgk import PatternIndex, Sequences, best_distances, extract_windows
from lapsewise.llm.columns import document_key, unique_column_name
from lapsewise.llm.execution import keep, broadcast_model, make_text_udf
from lapsewise.llm.words import ALPHANUMERIC, TokenizedTexts, normalize_texts
from lapsewise.operators.frames import union_all

# Window lengths in words. Each item uses the longest that fits in it, so few windows are needed.
_WINDOW_LENGTHS = np.array([0, 1, 2, 3, 4, 5, 6, 8, 10, 13, 16, 20, 25, 32, 40, 50, 64])


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy match settings. An item of n words matches within ``edit_rate * n`` word edits.

    ``recall`` is the target recall for matches at exactly that distance.
    """

    edit_rate: float = 0.2
    recall: float = 0.99
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.edit_rate <= 0.3:
            raise ValueError("The edit rate must lie between 0 and 0.3")


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 2_000_000,
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``matches`` array of ``item_id`` and ``distance`` structs.

    ``benchmark`` has the columns ``item_id`` and ``text``, and is broadcast in blocks of about
    ``block_bytes``. Words are case-insensitive runs of letters and digits. The new columns replace
    any existing columns with the same names.

    Documents and items without words never match, but a single-word item matches wherever that
    word occurs. A null ``item_id`` is reported as is, and identical items with different ids are
    all reported. Each document is matched on its own text, so null ids and duplicate rows are
    preserved. An empty benchmark flags nothing, and empty input yields empty output.
    """
    df, matches_column = _find_benchmark_matches(
        documents, benchmark, tolerance, id_column, text_column, block_bytes
    )
    output_columns = {
        "contaminated": F.size(matches_column) > 0,
        "matches": F.col(matches_column),
    }
    return df.withColumns(output_columns).drop(matches_column)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 2_000_000,
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, leaving the rest unchanged."""
    df, matches_column = _find_benchmark_matches(
        documents, benchmark, tolerance, id_column, text_column, block_bytes
    )
    return df.filter(F.size(matches_column) == 0).drop(matches_column)


def _find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance,
    id_column: str,
    text_column: str,
    block_bytes: int,
) -> tuple[DataFrame, str]:
    """Return the documents with an added column of sorted matches, and that column's name."""
    spark = documents.sparkSession
    matches_column = unique_column_name(documents, "found")
    items = benchmark.select(
        "item_id", F.make_valid_utf8("text").alias("text")
    ).distinct()
    total_bytes = items.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)
    ).first()[0]
    num_blocks = max(math.ceil((total_bytes or 0) / block_bytes), 1)
    return_type = f"array<struct<item_id:{items.dtypes[0][1]},distance:int>>"

    def broadcast_index(block: DataFrame) -> Broadcast:
        return broadcast_model(spark, ItemIndex(block.toArrow(), tolerance))

    def search_index(index: Broadcast) -> Column:
        return make_text_udf(
            spark, lambda texts: index.value.search(texts), return_type
        )(text_column)

    if num_blocks == 1:
        return (
            documents.withColumn(
                matches_column, F.array_sort(search_index(broadcast_index(items)))
            ),
            matches_column,
        )

    join_key = document_key(id_column, text_column)
    block_matches = []
    for block_id in range(num_blocks):
        index = broadcast_index(
            items.filter(F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id)
        )
        results = documents.select(
            join_key.alias("key"), search_index(index).alias("matches")
        )
        block_matches.append(
            keep(results.select("key", F.explode("matches").alias("match")), "copies")
        )
        index.destroy()
    matches_by_key = (
        union_all(block_matches)
        .groupBy("key")
        .agg(F.collect_set("match").alias("matches"))
    )
    matches_by_key = matches_by_key.select(
        F.struct("key", "matches").alias(matches_column)
    )
    matches = F.array_sort(F.coalesce(F.col(matches_column)["matches"], F.array()))
    joined = documents.join(
        matches_by_key, join_key == F.col(matches_column)["key"], "left"
    )
    return joined.withColumn(matches_column, matches), matches_column


class ItemIndex:
    """Index over one block of benchmark items, used to search batches of texts.

    An item spanning several windows is indexed by each, with its edit budget split between them.
    At least one window of any match is within its budget. Verification compares the whole item.
    """

    def __init__(self, items: pa.Table, tolerance: MatchTolerance):
        items = items.sort_by("text")
        self._ids = items["item_id"].combine_chunks()
        self._items = _hash_words(items["text"].combine_chunks())
        self._lengths = np.diff(self._items.offsets)
        self._edits = (self._lengths * tolerance.edit_rate + 1e-9).astype(int)
        self._telltales = _select_rarest_symbols(
            self._items, np.minimum(self._edits + 1, self._lengths)
        )
        self._indexes = []
        window_lengths = _WINDOW_LENGTHS[
            _WINDOW_LENGTHS.searchsorted(self._lengths, "right") - 1
        ]
        for length in np.unique(window_lengths[window_lengths > 0]).tolist():
            members = np.flatnonzero(window_lengths == length)
            num_windows = self._lengths[members] // length
            item_idx = np.repeat(members, num_windows)
            window_offsets = ranges(0, num_windows, step=length)
            starts = self._items.offsets[item_idx] + window_offsets
            patterns = extract_windows(
                self._items.symbols, starts, starts + length, length
            )
            max_edits = int((self._edits[members] // num_windows).max())
            index = PatternIndex(patterns, max_edits, tolerance.recall, tolerance.seed)
            self._indexes.append((index, item_idx, window_offsets))

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the ``item_id`` and minimum ``distance`` of every item found in each text."""
        words = _hash_words(texts)
        positions = _SymbolPositionIndex(words.symbols)
        hits = [np.empty((3, 0), np.int64)]
        for index, item_idx, window_offsets in self._indexes:
            for starts, pattern_idx in index.candidates(words.symbols, words.offsets):
                hits.append(
                    self._confirm(
                        words,
                        positions,
                        starts,
                        item_idx[pattern_idx],
                        window_offsets[pattern_idx],
                    )
                )
        hits = np.hstack(hits)
        text_idx, item_idx, distances = hits[:, np.lexsort(hits[::-1])]
        is_closest = run_start_mask(text_idx) | run_start_mask(item_idx)
        matches = make_struct_array(
            item_id=self._ids.take(item_idx[is_closest]),
            distance=distances[is_closest].astype(np.int32),
        )
        return pa.ListArray.from_arrays(
            text_idx[is_closest].searchsorted(range(len(texts) + 1)), matches
        )

    def _confirm(
        self,
        words: Sequences,
        positions: _SymbolPositionIndex,
        starts: np.ndarray,
        item_idx: np.ndarray,
        window_offsets: np.ndarray,
    ) -> np.ndarray:
        """Verify candidates and return the text index, item index and distance of each match.

        Nearby candidates for the same item share one comparison. A match with k edits retains at
        least one of any k + 1 words of its item, so ranges with none of the k + 1 rarest words are
        skipped. This prunes texts that only share the items' template.
        """
        text_idx = words.offsets.searchsorted(starts, "right") - 1
        stride = 2 * self._edits + 1
        bucket = (starts - window_offsets - words.offsets[text_idx]) // stride[item_idx]
        sorted_keys = np.array([text_idx, item_idx, bucket])[
            :, np.lexsort([bucket, text_idx, item_idx])
        ]
        text_idx, item_idx, bucket = sorted_keys[
            :, np.any([run_start_mask(row) for row in sorted_keys], axis=0)
        ]
        begin = words.offsets[text_idx] + (bucket - 1) * stride[item_idx]
        end = np.minimum(
            begin + 3 * stride[item_idx] + self._lengths[item_idx],
            words.offsets[text_idx + 1],
        )
        begin = np.maximum(begin, words.offsets[text_idx])
        has_rare_word = positions.hold_any(self._telltales, item_idx, begin, end)
        text_idx, item_idx, begin, end = np.array([text_idx, item_idx, begin, end])[
            :, has_rare_word
        ]
        distances = best_distances(self._items, item_idx, words.symbols, begin, end)
        return np.array([text_idx, item_idx, distances])[
            :, distances <= self._edits[item_idx]
        ]


class _SymbolPositionIndex:
    """Inverted index from symbols to their positions in a batch of texts."""

    def __init__(self, symbols: np.ndarray):
        self._entries = np.sort(
            symbols.astype(np.int64) << 31 | np.arange(len(symbols))
        )

    def hold_any(
        self,
        sequences: Sequences,
        indices: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Check if any symbol of sequence ``indices[i]`` occurs in ``[starts[i], ends[i])``."""
        counts = np.diff(sequences.offsets)[indices]
        search_keys = (
            sequences.symbols[ranges(sequences.offsets[indices], counts)].astype(
                np.int64
            )
            << 31
        )
        query_idx = parent_indices(counts)
        lower, upper = (
            self._entries.searchsorted(search_keys | bounds[query_idx])
            for bounds in (starts, ends)
        )
        return np.bincount(query_idx[lower < upper], minlength=len(indices)) > 0


def _select_rarest_symbols(items: Sequences, counts: np.ndarray) -> Sequences:
    """Select the ``counts[i]`` rarest symbols of item ``i``, by frequency across all items."""
    _, inverse, frequencies = np.unique(
        items.symbols, return_inverse=True, return_counts=True
    )
    ranked = items.symbols[
        np.lexsort([frequencies[inverse], parent_indices(np.diff(items.offsets))])
    ]
    return Sequences(
        ranked[ranges(items.offsets[:-1], counts)], lengths_to_offsets(counts)
    )


def _hash_words(texts: pa.Array) -> Sequences:
    words = TokenizedTexts.of(normalize_texts(texts), ALPHANUMERIC)
    return Sequences(words.hashes().astype(np.uint32) | 1, words.offsets)
