"""Finding and replacing stretches of text with built-in expressions alone.

Offsets count code points from 0, and a span's ``end`` is exclusive. The work grows about in
proportion to the text, however many spans it holds.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from beaconlake.functions.expressions import let

_SCAN_BLOCK_SIZE = 256
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """The running sums, or maxima, of an array of non-negative integers.

    Appending to an array copies it, so a long array is scanned in blocks.
    """
    zero = lit(0).cast("bigint")

    def scan(items: Column, start: Column) -> Column:
        return aggregate(
            items,
            array(start),
            lambda so_far, item: array_append(
                so_far, combine(element_at(so_far, -1), item)
            ),
        )

    def cut(items: Column) -> Column:
        last = size(items) - 1
        firsts = when(
            last >= 0, sequence(lit(0), last, lit(_SCAN_BLOCK_SIZE))
        ).otherwise(array())
        places = transform(
            firsts, lambda at: sequence(at, least(at + _SCAN_BLOCK_SIZE - 1, last))
        )
        return transform(
            places, lambda block: transform(block, lambda at: get(items, at))
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, zero, lambda a, b: combine(a, b))
        )
        starts = F.slice(scan(totals, zero), 1, size(blocks))
        return flatten(
            zip_with(
                blocks,
                starts,
                lambda block, at: F.slice(scan(block, at), 2, _SCAN_BLOCK_SIZE),
            )
        )

    return let(let(values, cut), scan_blocks)


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern as ``array<struct<value, start, end>>``.

    The pattern must not match the empty string.
    """

    def place(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        steps = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        placed = zip_with(
            values,
            prefix_scan(steps),
            lambda value, end: struct(
                value.alias("value"),
                (end - length(value)).alias("start"),
                end.alias("end"),
            ),
        )
        return when(size(values) > 0, placed).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), place)


def replace_spans(
    text: Column, spans: Column, replace: Callable[[Column, Column], Column]
) -> Column:
    """Put ``replace(span, width)`` in the place of each of an array of spans, in any order.

    Where spans overlap, the one that starts first takes the shared part. ``width`` is what is left
    to a span, and one that is left nothing is skipped. A text without spans is returned as it is.
    """
    ranked = transform(
        spans,
        lambda span: struct(
            span.start.alias("a"), (-span.end).alias("b"), span.alias("span")
        ),
    )

    def splice(ordered: Column, wide: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            part = substring(
                wide, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return decode(concat(lit(_BYTE_ORDER_MARK), part), "UTF-32")

        def piece(span: Column, done: Column) -> Column:
            start = greatest(span.start, done)
            replaced = concat(between(done, start), replace(span, span.end - start))
            tail = between(done, (length(wide) / 4).cast("bigint"))
            return when(span.isNull(), tail).when(span.end > done, replaced)

        done = array_prepend(prefix_scan(ordered.end, greatest), lit(0).cast("bigint"))
        return array_join(zip_with(ordered, done, piece), "")

    # With four bytes to every code point, a substring is found without scanning up to it.
    spliced = let(
        sort_array(ranked).span,
        lambda ordered: let(encode(text, "UTF-32"), lambda wide: splice(ordered, wide)),
    )
    return when(size(spans) > 0, spliced).otherwise(text)
