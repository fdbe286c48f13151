"""The hashtag rule as column expressions.

A post's text is split on the space character only. A token counts as a
hashtag when a ``#`` is left after deleting every ``#_`` from it, so
``C#``, ``#a#b``, a lone ``#`` and URL fragments count while ``#_x`` does
not. The tag is the original token with every character outside ASCII
letters, digits and ``_`` deleted: cleaning never splits a token, ``#a#b``
gives ``ab``, ``#café`` gives ``caf`` and a tag wholly in another script
gives the empty string, which is a real tag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens are separated by the space character U+0020 only.
TOKEN_SEPARATOR = " "
# Characters a cleaned tag keeps.
TAG_CHARACTERS = "A-Za-z0-9_"


def tokens(text: Column) -> Column:
    """Split text on single spaces; empty tokens are kept, null stays null."""
    return F.split(text, TOKEN_SEPARATOR, -1)


def is_hashtag(token: Column) -> Column:
    """True when a ``#`` remains after deleting every ``#_`` from the token."""
    return F.contains(F.replace(token, F.lit("#_"), F.lit("")), F.lit("#"))


def clean_tag(token: Column) -> Column:
    """Delete every character outside ASCII letters, digits and ``_``."""
    return F.regexp_replace(token, f"[^{TAG_CHARACTERS}]", "")


def tags(text: Column) -> Column:
    """All tags of a text, in token order, repeats kept (null text: null)."""
    return F.transform(F.filter(tokens(text), is_hashtag), clean_tag)
