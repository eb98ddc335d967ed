"""Substring deduplication across a corpus, using Rabin-Karp hashes of sliding word windows.

1. Hash every window. Each batch of texts is deduplicated locally first, so a very common passage
   is shuffled to its bucket only once per batch.
2. Group the windows into buckets of bounded size and mark all but the earliest occurrence of each
   as repeats. Windows are shuffled in compressed blocks. When there are too many buckets to fill
   a block for each, the shuffle runs in several stages, as in a radix sort, and deduplicates
   again at every stage.
3. Join the repeats back to their documents, merge them into maximal intervals and remove those.

Two windows are treated as equal if they share a 64-bit hash and a bucket, which is chosen by a
second hash. The bucket count scales with the corpus, so the collision probability per window
stays near 1e-13 at any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.arrays import mix64, ranges, run_offsets, run_start_mask
from lapsewise.llm.columns import unique_column_name, with_struct_fields
from lapsewise.llm.execution import limit_arrow_batch_size, keep, make_text_udf
from lapsewise.llm.words import TokenizedTexts, compute_window_hashes

_WINDOW_DTYPE = np.dtype(
    [("hash", "<u8"), ("id", "<i8"), ("tie", "<i8"), ("start", "<i4"), ("route", "<u4")]
)
# ``settled`` marks a block whose windows are already known to be repeats.
_SHUFFLE_BLOCK_SCHEMA = "bucket long, settled boolean, windows binary"
_BUCKET_BASE = 0xD6E8FEB86659FD93
_MAX_ID = (1 << 63) - 1
_INTERVAL = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_REMOVAL_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed", pa.list_(_INTERVAL)),
        ("kept_text", pa.string()),
    ]
)
_REMOVAL_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start:int,end:int>>, kept_text string"


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = 5_000_000,
    fan_out: int = 32_768,
) -> DataFrame:
    """Remove every word covered by a window that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Earlier means a smaller
    integer id, or an earlier start in the same document; windows are matched on the original text.
    There is one bucket per ``bucket_bytes`` of text, and each shuffle splits that much text at most
    ``fan_out`` ways. Neither setting affects the result.

    Adds ``n_words``, ``n_removed``, ``removed`` (maximal intervals of word positions, end
    exclusive) and ``kept_text`` (whitespace preserved), replacing input columns of the same name.

    Null text has no words and stays null. A text shorter than a window is unchanged. Null ids sort
    last, and different texts with the same id are ordered by hash. Duplicate rows count as one
    document and each get its result. Empty input produces empty output.
    """
    if fan_out < 2:
        raise ValueError("The fan-out must be at least 2")
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    num_rows, num_distinct_ids, total_bytes = documents.agg(
        F.count("*"), F.count_distinct(id_column), F.sum(F.octet_length(text_column))
    ).first()
    # When ids are unique, a constant tiebreaker avoids shuffling a text hash with every window.
    tiebreaker = (
        F.lit(0).cast("long")
        if num_rows == num_distinct_ids
        else F.xxhash64(text_column)
    )
    doc_id = F.coalesce(F.col(id_column).cast("long"), F.lit(_MAX_ID))
    join_key = F.struct(doc_id.alias("id"), tiebreaker.alias("tie"))

    texts_df = documents.select(
        doc_id.alias("id"), tiebreaker.alias("tie"), F.col(text_column).alias("text")
    )
    first_stage, *later_stages = _plan_shuffle_stages(
        (total_bytes or 0) // bucket_bytes + 1, fan_out
    )
    blocks_df = texts_df.mapInArrow(
        partial(_partition_windows, width=window_words, leg=first_stage),
        _SHUFFLE_BLOCK_SCHEMA,
    )
    for stage in later_stages:
        blocks_df = _reshuffle_blocks(blocks_df, stage)

    repeats_column = unique_column_name(documents, "repeats")
    repeats_df = (
        blocks_df.groupBy("bucket")
        .applyInArrow(_find_repeats, "id long, tie long, start int")
        .groupBy(F.struct("id", "tie").alias("key"))
        .agg(F.collect_list("start").alias("starts"))
        .select(F.struct("key", "starts").alias(repeats_column))
    )
    joined_df = documents.join(
        keep(repeats_df, "repeats"), join_key == F.col(repeats_column)["key"], "left"
    )
    remove_repeats_udf = make_text_udf(
        spark, partial(_remove_repeats, width=window_words), _REMOVAL_RESULT_SCHEMA
    )
    return with_struct_fields(
        joined_df, remove_repeats_udf(text_column, F.col(repeats_column)["starts"])
    ).drop(repeats_column)


class _ShuffleStage(NamedTuple):
    """A shuffle that narrows a window's target range from ``before`` buckets to ``after``.

    A window's ``route`` is the offset of its final bucket within its current range.
    """

    before: int
    after: int

    def send(self, windows: np.ndarray, source_bucket: int) -> pa.RecordBatch:
        """Build one block per subrange. ``source_bucket`` determines the target bucket within it."""
        subranges = windows["route"] // self.after
        order = np.argsort(
            subranges.astype(np.min_scalar_type(subranges.max())), kind="stable"
        )
        subranges, windows = subranges[order].astype(np.int64), windows.take(order)
        windows["route"] %= self.after
        target_buckets = (
            source_bucket
            - source_bucket % self.before
            + subranges * self.after
            + source_bucket % self.after
        )
        runs = pairwise(run_offsets(subranges))
        return _build_shuffle_blocks(
            ((target_buckets[start], windows[start:end]) for start, end in runs),
            settled=False,
        )


def _plan_shuffle_stages(num_buckets: int, fan_out: int) -> list[_ShuffleStage]:
    """Return the fewest stages of equal fan-out that cover at least ``num_buckets`` buckets."""
    num_stages = 1
    while fan_out**num_stages < num_buckets:
        num_stages += 1
    radix = min(math.ceil(num_buckets ** (1 / num_stages)), fan_out)
    return [
        _ShuffleStage(radix**remaining, radix ** (remaining - 1))
        for remaining in range(num_stages, 0, -1)
    ]


def _partition_windows(
    batches: Iterator[pa.RecordBatch], width: int, leg: _ShuffleStage
) -> Iterator[pa.RecordBatch]:
    """Partition each batch's distinct windows into blocks and emit the rest as known repeats."""
    for batch in batches:
        words = TokenizedTexts.of(batch["text"])
        word_hashes = words.hashes()
        window_counts = np.maximum(words.counts - width + 1, 0)
        window_starts = ranges(words.offsets[:-1], window_counts)
        if not len(window_starts):
            continue
        windows = np.zeros(len(window_starts), _WINDOW_DTYPE)
        windows["hash"] = compute_window_hashes(word_hashes, window_starts, width)
        windows["id"] = np.repeat(batch["id"].to_numpy(), window_counts)
        windows["tie"] = np.repeat(batch["tie"].to_numpy(), window_counts)
        windows["start"] = ranges(0, window_counts)
        earliest, repeats = _split_earliest(windows)

        source_bucket = (
            int(mix64(windows["hash"][:1] + windows["id"][:1].view(np.uint64))[0])
            % leg.before
        )
        bucket_hashes = mix64(
            compute_window_hashes(
                word_hashes, window_starts[earliest], width, _BUCKET_BASE
            )
        )
        windows = windows.take(earliest)
        windows["route"] = bucket_hashes % leg.before
        yield leg.send(windows, source_bucket)
        yield _build_repeats_block(repeats, source_bucket)


def _reshuffle_blocks(blocks_df: DataFrame, leg: _ShuffleStage) -> DataFrame:
    """Group blocks by intermediate bucket, mark the repeats and repartition the other windows."""

    def deduplicate_and_forward(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        distinct_windows = np.empty(0, _WINDOW_DTYPE)
        for batch in batches:
            bucket = batch["bucket"][0].as_py()
            distinct_windows, repeats = _merge_distinct_windows(distinct_windows, batch)
            yield pa.concat_batches(
                [batch.filter(batch["settled"]), _build_repeats_block(repeats, bucket)]
            )
        if len(distinct_windows):
            yield leg.send(distinct_windows, bucket)

    return blocks_df.groupBy("bucket").applyInArrow(
        deduplicate_and_forward, _SHUFFLE_BLOCK_SCHEMA
    )


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per repeat in a bucket, holding only its distinct windows in memory."""
    distinct_windows = np.empty(0, _WINDOW_DTYPE)
    for batch in batches:
        distinct_windows, repeats = _merge_distinct_windows(distinct_windows, batch)
        for chunk in chain([repeats], _unpack_shuffle_blocks(batch, settled=True)):
            yield pa.record_batch(
                {field: chunk[field].copy() for field in ("id", "tie", "start")}
            )


def _merge_distinct_windows(
    distinct_windows: np.ndarray, blocks: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Merge in the blocks not marked ``settled`` and return the distinct windows and repeats."""
    windows = np.concatenate(
        [distinct_windows, *_unpack_shuffle_blocks(blocks, settled=False)]
    )
    earliest, repeats = _split_earliest(windows)
    return windows.take(earliest), repeats


def _split_earliest(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the earliest window for each hash, and all later occurrences."""
    order = np.argsort(windows["hash"])
    counts = np.diff(run_offsets(windows["hash"][order]))
    duplicate_indices = order[np.repeat(counts > 1, counts)]
    duplicate_indices = duplicate_indices[
        np.lexsort(
            [
                windows[field][duplicate_indices]
                for field in reversed(_WINDOW_DTYPE.names)
            ]
        )
    ]
    sorted_duplicates = windows.take(duplicate_indices)
    is_repeat = ~run_start_mask(sorted_duplicates["hash"])
    is_earliest = np.ones(len(windows), bool)
    is_earliest[duplicate_indices[is_repeat]] = False
    # Skip windows that match the previous one in every field: they come from duplicate input rows.
    return np.flatnonzero(is_earliest), sorted_duplicates.compress(
        is_repeat & run_start_mask(sorted_duplicates)
    )


def _build_repeats_block(repeats: np.ndarray, bucket: int) -> pa.RecordBatch:
    """Build a block of repeats, zeroing the unneeded hash and route in place to compress better."""
    repeats["hash"] = repeats["route"] = 0
    return _build_shuffle_blocks([(bucket, repeats)], settled=True)


def _build_shuffle_blocks(
    bucketed_windows: Iterable[tuple[int, np.ndarray]], settled: bool
) -> pa.RecordBatch:
    rows = [
        (int(bucket), settled, _pack_windows(windows))
        for bucket, windows in bucketed_windows
    ]
    return pa.record_batch(list(zip(*rows)), ["bucket", "settled", "windows"])


def _unpack_shuffle_blocks(
    blocks: pa.RecordBatch, settled: bool
) -> Iterator[np.ndarray]:
    payloads = blocks["windows"].filter(pc.equal(blocks["settled"], settled))
    return map(_unpack_windows, payloads.to_pylist())


def _pack_windows(windows: np.ndarray) -> bytes:
    """Compress to about ten bytes per window, transposing bytes so ids and positions compress well."""
    return zstandard.compress(
        windows.view(np.uint8).reshape(-1, _WINDOW_DTYPE.itemsize).T.tobytes(), 1
    )


def _unpack_windows(packed: bytes) -> np.ndarray:
    columns = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        _WINDOW_DTYPE.itemsize, -1
    )
    return np.frombuffer(columns.T.tobytes(), _WINDOW_DTYPE)


def _remove_repeats(texts: pa.Array, repeats: pa.Array, width: int) -> pa.Array:
    """Merge each text's repeated windows into intervals and remove them from the text."""
    words = TokenizedTexts.of(texts)
    results = []
    for row, (text, starts) in enumerate(zip(texts, repeats)):
        first_word = words.offsets[row]
        num_words = words.offsets[row + 1] - words.offsets[row]
        text_start = words.text_starts[row]
        text_end = words.text_starts[row + 1] - 1
        if not starts.is_valid:
            results.append(
                (
                    num_words,
                    0,
                    [],
                    words.data[text_start:text_end] if text.is_valid else None,
                )
            )
            continue
        intervals = _merge_intervals(starts.values.to_numpy(), width)
        byte_offsets = np.append(
            words.starts[first_word : first_word + num_words], text_end
        )
        boundaries = [text_start, *byte_offsets[intervals.ravel()], text_end]
        kept_text = b"".join(
            words.data[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
        )
        results.append(
            (
                num_words,
                np.diff(intervals).sum(),
                [*map(tuple, intervals.tolist())],
                kept_text,
            )
        )
    return pa.array(results, _REMOVAL_RESULT_TYPE)


def _merge_intervals(starts: np.ndarray, width: int) -> np.ndarray:
    """Return (start, end) intervals covering the windows, merging overlapping or adjacent ones."""
    starts = np.sort(starts)
    gaps = np.flatnonzero(np.diff(starts) > width)
    return np.column_stack(
        [starts[np.append(0, gaps + 1)], starts[np.append(gaps, -1)] + width]
    )
