"""Helpers for operators that add columns to a table of documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Holds a row's own columns while an operator works beside them.
ROW = "__row"

#: The white space between words, as members of a character class.
BLANKS = r"\x20\x09-\x0D"


def packed(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one struct, so that helper columns never clash with them."""
    return F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias(ROW)


def unpacked(docs: DataFrame, outputs: dict[str, Column]) -> list[Column]:
    """The columns packed from ``docs`` followed by ``outputs``.

    A column of ``docs`` that has an output's name (in any case) is replaced.
    """
    taken = {name.lower() for name in outputs}
    kept = [F.col(ROW)[c].alias(c) for c in docs.columns if c.lower() not in taken]
    return [*kept, *[value.alias(name) for name, value in outputs.items()]]


def words_of(text: Column) -> Column:
    """Words between white space; none for a null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"[{BLANKS}]+"), lambda w: w != "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


#: Elements of an array that are worked on at a time where each step copies what came before.
BLOCK = 256


def blocks_of(array: Column) -> Column:
    """An array cut into arrays of at most ``BLOCK`` elements."""
    return let(array, lambda a: F.transform(
        F.when(F.size(a) > 0, F.sequence(F.lit(0), F.floor((F.size(a) - 1) / BLOCK).cast("int"))).otherwise(F.array().cast("array<int>")),
        lambda i: F.slice(a, i * BLOCK + 1, F.lit(BLOCK))))


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """An array of ints with each element combined with all before it (a running sum or maximum, from 0 on).

    Appending to an array copies it, so this goes by blocks, then over what
    the blocks end with.
    """
    nothing = F.array().cast("array<int>")

    def appended(values: Column) -> Column:
        last = F.struct(F.lit(0).alias("last"), nothing.alias("all"))
        return F.aggregate(values, last, lambda state, x: let(combine(state["last"], x), lambda now: F.struct(now.alias("last"), F.array_append(state["all"], now).alias("all"))),
                           lambda state: state["all"])

    def joined(blocks: Column) -> Column:
        ends = appended(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return let(ends, lambda done: F.flatten(F.transform(blocks, lambda block, i: F.when(i == 0, block).otherwise(
            let(F.get(done, i - 1), lambda before: F.transform(block, lambda x: combine(before, x)))))))

    return let(F.transform(blocks_of(numbers), appended), joined)


def small(table: DataFrame, rows: int) -> DataFrame:
    """``table`` with a broadcast hint if it has at most ``rows`` rows, else unchanged.

    It is counted for that, so it should be cheap to read.
    """
    return F.broadcast(table) if table.count() <= rows else table
