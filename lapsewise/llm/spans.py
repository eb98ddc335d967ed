"""Text span operations using built-in Spark expressions, with offsets in code points.

A span is a struct with ``start`` and an exclusive ``end``. All expressions operate on a single row
and run in O(n log n) time for a text with n spans.
"""

from __future__ import annotations

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body uses it in a loop."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of ``values``, doubling the stride on each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, i: F.coalesce(combine(x, F.get(acc, i - stride)), x)
        )

    def scan(elements: Column) -> Column:
        passes = F.sequence(F.lit(0), F.log2(F.size(elements) + 1).cast("int"))
        return F.aggregate(
            F.transform(passes, lambda n: F.pow(2, n).cast("int")), elements, scan_step
        )

    return let(values, scan)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as spans, each with its ``value``."""

    def to_spans(values: Column) -> Column:
        strides = F.zip_with(
            F.split(text, pattern), values, lambda a, b: F.length(a) + F.length(b)
        )
        ends = running(F.slice(strides, 1, F.size(values)), operator.add)
        return F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def with_text_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``body`` with a (start, end) function that slices the text without scanning to start."""

    def make_slicer(code_points: Column) -> Callable[[Column, Column], Column]:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = F.substring(code_points, start * 4 + 1, (end - start) * 4)
            # The decoder strips one leading BOM, so prepend one to preserve any in the text itself.
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32")

        return slice_text

    return let(
        F.encode(F.make_valid_utf8(text), "UTF-32"),
        lambda encoded: body(make_slicer(encoded)),
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``. Spans must be sorted by start.

    Overlapping spans are merged and use the first span's replacement.
    """

    def rewrite(
        slice_text: Callable[[Column, Column], Column], max_ends: Column
    ) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            segment = F.concat(slice_text(prev_end, span["start"]), span["replacement"])
            return F.when(span["start"] >= prev_end, segment)

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat_ws("", F.transform(spans, build_segment), suffix)

    ends = running(spans["end"], F.greatest)
    rewritten = with_text_slicer(
        text, lambda slice_text: let(ends, lambda e: rewrite(slice_text, e))
    )
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(parts, ",")
