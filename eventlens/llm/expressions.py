"""Array expressions that the operators written in built-in functions share."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

SUMS_PER_BLOCK = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for the whole body.

    The optimizer would otherwise inline it into the body's lambdas, to be evaluated per element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def _prefix_sums_from(start: Column, values: Column) -> Column:
    def extend(sums: Column, value: Column) -> Column:
        return array_append(sums, element_at(sums, -1) + value)

    return aggregate(values, array(start), extend)


def running_totals(values: Column) -> Column:
    """The sum up to and including each element of a non-empty array of integers.

    Appending to an array copies it, so the sums are built in blocks to keep long arrays cheap.
    """

    def in_blocks(values: Column) -> Column:
        firsts = sequence(lit(1), size(values), lit(SUMS_PER_BLOCK))
        return transform(firsts, lambda first: F.slice(values, first, SUMS_PER_BLOCK))

    def totals(blocks: Column) -> Column:
        sizes = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda a, b: a + b)
        )
        starts = F.slice(_prefix_sums_from(lit(0), sizes), 1, size(blocks))
        summed = zip_with(starts, blocks, _prefix_sums_from)
        return flatten(transform(summed, lambda sums: F.slice(sums, 2, SUMS_PER_BLOCK)))

    return let(let(values, in_blocks), totals)
