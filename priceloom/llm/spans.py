"""Built-in column expressions for arrays of spans (structs with `start` and `end` fields)."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from priceloom.functions.binding import bind

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of an array with an associative `combine` function (addition by default).

    The stride doubles at each step (Hillis-Steele scan). Appending one sum at a time would take quadratic time.
    """

    def apply_stride(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        steps = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(
            transform(steps, lambda step: F.pow(2, step).cast("int")),
            array,
            apply_stride,
        )

    return bind(values, scan)


def span(start: Column, end: Column) -> Column:
    """Build a span struct with only `start` and `end` fields."""
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted by start."""

    def merge_sorted(ordered: Column, max_ends: Column) -> Column:
        starts = F.filter(
            ordered["start"], lambda start, i: (i == 0) | (start > get(max_ends, i - 1))
        )
        ends = F.filter(
            max_ends,
            lambda end, i: (i == size(max_ends) - 1)
            | (get(ordered, i + 1)["start"] > end),
        )
        return zip_with(starts, ends, span)

    return bind(
        sort_array(transform(spans, lambda s: span(s["start"], s["end"]))),
        lambda ordered: bind(
            prefix_scan(ordered["end"], greatest),
            lambda max_ends: merge_sorted(ordered, max_ends),
        ),
    )


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract the substring for each span. Slicing fixed-width UTF-32 makes each offset lookup constant-time."""

    def extract_text(encoded: Column, bounds: Column) -> Column:
        span_bytes = substring(
            encoded, 4 * bounds["start"] + 1, 4 * (bounds["end"] - bounds["start"])
        )
        return decode(concat(lit(_UTF32_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return bind(
        encode(text, "UTF-32"),
        lambda encoded: transform(spans, lambda s: extract_text(encoded, s)),
    )


def redact(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """Merge the spans and replace each with `mask`. Text with no spans is returned unchanged."""

    def invert_spans(merged: Column) -> Column:
        return zip_with(
            array_prepend(merged["end"], 0),
            array_append(merged["start"], length(text)),
            span,
        )

    def apply_mask(span_array: Column) -> Column:
        unmasked_segments = extract_span_texts(
            text, bind(merge_spans(span_array), invert_spans)
        )
        return when(
            size(span_array) > 0, array_join(unmasked_segments, mask)
        ).otherwise(text)

    return bind(spans, apply_mask)
