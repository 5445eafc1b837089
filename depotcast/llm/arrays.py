"""Array algorithms as Spark SQL expressions, all subquadratic in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

Search = Callable[[Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than per element inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def _powers_of_two(values: Column) -> Column:
    """Return the powers of two (1, 2, 4, ...) up to the length of `values`."""
    exponents = sequence(lit(0), F.length(F.bin(size(values))) - 1)
    return transform(
        exponents, lambda exponent: call_function("shiftleft", lit(1), exponent)
    )


def with_binary_search(
    sorted_values: Column, body: Callable[[Search], Column]
) -> Column:
    """Return `body(lower_bound)`.

    `lower_bound(x)` uses binary search to count the elements of `sorted_values` less than `x`.
    """

    def with_steps(steps: Column) -> Column:
        def lower_bound(target: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                is_below = get(sorted_values, index + step - 1) < target
                return when(is_below, index + step).otherwise(index)

            return aggregate(steps, lit(0), advance)

        return body(lower_bound)

    return let(reverse(_powers_of_two(sorted_values)), with_steps)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of `values` using the Hillis-Steele algorithm."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def update_element(x: Column, i: Column) -> Column:
            return when(i >= stride, combine(get(acc, i - stride), x)).otherwise(x)

        return transform(acc, update_element)

    return let(values, lambda arr: aggregate(_powers_of_two(arr), arr, scan_step))


def match_spans(text: Column, pattern: str) -> Column:
    """Return ``start, end, value`` for each leftmost, non-overlapping regex match.

    Offsets are in code points. The pattern must not match the empty string.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        return zip_with(
            prefix_scan(segment_lengths, lambda acc, length: acc + length),
            matches,
            lambda end, value: struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)
