"""Cutting spans out of a text with built-in expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    element_at,
    get,
    lit,
    size,
    substr,
    transform,
    when,
    zeroifnull,
)


def replace_spans(
    content: Column,
    spans: Column,
    filler: Callable[[Column], Column] = lambda _: lit(""),
) -> Column:
    """The bytes of ``content`` with each span replaced by its ``filler``, a string.

    ``spans`` is a sorted array of disjoint ``start`` and ``end`` byte offsets, or null for none.
    Offsets in bytes keep the work linear, where offsets in characters would rescan the text.
    """

    def cut(data: Column) -> Column:
        def up_to(span: Column, place: Column) -> Column:
            resume = zeroifnull(get(spans, place - 1)["end"])
            gap = substr(data, resume + 1, span["start"] - resume)
            return concat(gap.cast("string"), filler(span))

        rest = substr(data, element_at(spans, -1)["end"] + 1)
        return concat(array_join(transform(spans, up_to), "").cast("binary"), rest)

    # As the argument of a lambda the text is converted once, not once for every span.
    data = content.cast("binary")
    return when(size(spans) > 0, transform(array(data), cut)[0]).otherwise(data)
