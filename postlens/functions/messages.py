"""Result messages as column expressions.

A result message value is a JSON-encoded string (its bytes start and end
with a double quote) whose content is ``<kind>_result@@<payload>``. The
payload is a Python-style dict text, ``{'tag': 12, '': 3}``: read with
single quotes as double quotes, it is a JSON object of integer counts in
ranking order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens import domains, schemas
from postlens.functions import posts as P

DELIMITER = "@@"
KINDS = (domains.HASHTAG, domains.CLASSIFICATION, domains.EMOTION)


def json_string_content(value: Column) -> Column:
    """Content of a value that is one JSON string; null for anything else."""
    return P.parse_string(P.as_text(value))


def prefix_of(content: Column) -> Column:
    """Text before the first delimiter."""
    return F.substring_index(content, DELIMITER, 1)


def payload_of(content: Column) -> Column:
    """Text after the first delimiter (null when there is none)."""
    at = F.instr(content, DELIMITER)
    return F.when(at > 0, F.substr(content, at + F.lit(len(DELIMITER))))


def kind_of(prefix: Column) -> Column:
    """Kind named by an exact prefix; null for an unknown prefix."""
    out = None
    for kind in KINDS:
        cond = prefix == F.lit(domains.prefix(kind))
        out = F.when(cond, F.lit(kind)) if out is None else out.when(cond, F.lit(kind))
    return out


def parse_counts(payload: Column) -> Column:
    """Payload as an ordered map of entry to count; null unless the payload,
    with single quotes read as double quotes, is a JSON object whose every
    value is an integer."""
    counts = P.parse_object(F.replace(payload, F.lit("'"), F.lit('"')), schemas.COUNTS)
    return F.when(F.forall(F.map_values(counts), lambda v: v.isNotNull()), counts)


def encode_snapshot(kind: str, entries: Column) -> Column:
    """The message value of one snapshot.

    ``entries`` is an array of (key, count) structs in rank order. The value
    is the JSON string ``"<kind>_result@@{'key': count, ...}"`` with both
    outer double quotes. Keys are clean tags or fixed labels, which never
    hold a quote, a backslash or the delimiter, so nothing is escaped.
    """
    body = F.array_join(
        F.transform(
            entries,
            lambda e: F.concat(F.lit("'"), e.getField("key"), F.lit("': "), e.getField("count").cast("string")),
        ),
        ", ",
    )
    return F.concat(F.lit(f'"{domains.prefix(kind)}{DELIMITER}{{'), F.coalesce(body, F.lit("")), F.lit('}"'))
