"""Array expressions for the operators that run without Python."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

_CHUNK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once; a lambda would compute it for every element."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """0 to ``count`` - 1; empty unless ``count`` is positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def cumulative_sums(numbers: Column) -> Column:
    """The sums of an integer array up to and including each element.

    Appending to an array copies it, so a long array is summed in chunks.
    """

    def sums_from(start: Column, terms: Column) -> Column:
        return aggregate(
            terms,
            array(start),
            lambda sums, term: concat(sums, array(element_at(sums, -1) + term)),
        )

    def chunked(terms: Column) -> Column:
        count = ceil(size(terms) / _CHUNK_SIZE).cast("int")
        return transform(
            indices(count), lambda at: F.slice(terms, at * _CHUNK_SIZE + 1, _CHUNK_SIZE)
        )

    def summed(chunks: Column) -> Column:
        totals = transform(
            chunks, lambda chunk: aggregate(chunk, lit(0), lambda a, b: a + b)
        )
        starts = F.slice(sums_from(lit(0), totals), 1, size(chunks))
        return flatten(
            zip_with(
                starts,
                chunks,
                lambda at, chunk: F.slice(sums_from(at, chunk), 2, _CHUNK_SIZE),
            )
        )

    return let(let(numbers, chunked), summed)
