"""Array column expressions that Spark SQL does not provide."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(
        F.array()
    )


def chunk_array(values: Column, size: int) -> Column:
    """Split an array into consecutive chunks of ``size`` elements; the last may be shorter."""

    def split_into_chunks(array: Column) -> Column:
        chunk_indices = indices(F.ceil(F.size(array) / size))
        return F.transform(chunk_indices, lambda i: F.slice(array, i * size + 1, size))

    return let(values, split_into_chunks)


def total(values: Column, data_type: str = "long") -> Column:
    """Return the sum of an array's elements."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, value: acc + value)


def cumulative_sums(values: Column) -> Column:
    """Return the cumulative sums of an integer array.

    The sums are computed in chunks because every append copies the array.
    """

    def compute_prefix_sums(numbers: Column) -> Column:
        return F.aggregate(
            numbers,
            F.array(F.lit(0).cast("long")),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def accumulate_chunk(chunk: Column, offset: Column) -> Column:
        return F.transform(
            F.slice(compute_prefix_sums(chunk), 2, _CHUNK_SIZE), lambda x: offset + x
        )

    def combine_chunks(chunks: Column) -> Column:
        offsets = F.slice(
            compute_prefix_sums(F.transform(chunks, lambda chunk: total(chunk))),
            1,
            F.size(chunks),
        )
        return F.flatten(F.zip_with(chunks, offsets, accumulate_chunk))

    return let(chunk_array(values, _CHUNK_SIZE), combine_chunks)


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start``, ``end`` and ``value``.

    Offsets are zero-based code points and ``end`` is exclusive. The pattern must not match "".
    """

    def build_match(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def with_positions(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        end_deltas = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = F.zip_with(values, cumulative_sums(end_deltas), build_match)
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_positions)
