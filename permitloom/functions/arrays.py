"""Helpers that use Spark's higher-order array functions where plain expressions are not enough."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without Spark re-evaluating ``value`` in each branch or iteration."""
    return F.transform(F.array(value), func)[0]


def count_up_to(ascending: Column, value: Column) -> Column:
    """Count the elements <= ``value`` in a sorted array using binary search. Never returns null."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            F.try_element_at(ascending, candidate) <= value, candidate
        ).otherwise(count)

    highest_bit = F.log2(F.array_size(ascending) + 1).cast("int")
    return F.coalesce(
        F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), search_step), F.lit(0)
    )
