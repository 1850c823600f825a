"""Find and replace text spans within a row, using only Spark SQL functions.

Offsets are zero-based code point positions with exclusive ends. Runtime is roughly linear in the
text length, regardless of the number of spans.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once however often it is referenced."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in O(log n) doubling steps."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return let(
        values,
        lambda initial: F.aggregate(
            _doubling_steps(F.size(initial)), initial, scan_step
        ),
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches, with `start`, `end`, `value` and `before`/`after` context.

    The pattern must not match the empty string.
    """

    def build_matches(values: Column, gaps: Column, ends: Column) -> Column:
        return F.transform(
            values,
            lambda value, i: F.struct(
                (ends[i] - F.length(value)).alias("start"),
                ends[i].alias("end"),
                value.alias("value"),
                F.right(
                    F.concat_ws("", F.get(values, i - 1), gaps[i]), F.lit(CONTEXT_CHARS)
                ).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def add_offsets(values: Column, gaps: Column) -> Column:
        strides = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            prefix_scan(strides, lambda acc, x: acc + x),
            lambda ends: build_matches(values, gaps, ends),
        )

    def locate_matches(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: add_offsets(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def redacted(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its uppercased `kind` in brackets.

    Spans must be sorted by `start`. A span that overlaps an earlier one is merged into it.
    """

    def rebuild(chars: Column, max_ends: Column) -> Column:
        def slice_gap(i: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, max_ends[i] + 1, end - max_ends[i]), "")

        def redact_span(span: Column, i: Column) -> Column:
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= max_ends[i], F.concat(slice_gap(i, span["start"]), tag)
            )

        return F.concat(
            F.array_join(F.transform(spans, redact_span), ""),
            slice_gap(F.size(spans), F.size(chars)),
        )

    rebuilt = let(
        F.split(text, ""),
        lambda chars: let(max_preceding_end(spans), lambda ends: rebuild(chars, ends)),
    )
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)


def max_preceding_end(spans: Column) -> Column:
    """Return the maximum `end` of the spans preceding each span, followed by the overall maximum."""
    return F.concat(F.array(F.lit(0)), prefix_scan(spans["end"], F.greatest))


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of `pattern` in `text`."""
    return F.regexp_count(text, F.lit(pattern))


def distance_to_keyword(before: Column, keywords: Iterable[str]) -> Column:
    """Count the characters since the last keyword, ignoring case. Return `2 * CONTEXT_CHARS` if there is none."""
    parts = F.split(before, f"(?<![a-z](?=[a-z]))(?i:{'|'.join(keywords)})s?(?![a-z])")
    return let(
        parts,
        lambda p: F.when(F.size(p) > 1, F.length(F.element_at(p, -1))).otherwise(
            2 * CONTEXT_CHARS
        ),
    )


def _doubling_steps(size: Column) -> Column:
    return F.sequence(F.lit(0), F.log2(F.greatest(size, F.lit(1))).cast("int"))
