"""JSON post values as column expressions.

A record value is read as UTF-8 JSON against a fixed, narrow schema:
member names are case-sensitive, a number becomes its decimal text, and a
missing member, a JSON null or an unparseable value gives null rather than
failing the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from postlens import schemas

# White space trimmed from raw feed lines before parsing.
WHITESPACE = " \t\r\n\f\u000b"


def as_text(col: Column) -> Column:
    """Bytes decoded as UTF-8 (null stays null)."""
    return col.cast("string")


# An object followed by what would close the array that it is read in.
CLOSED_EARLY = r"\}\s*\]"


def _stands_alone(json_text: Column) -> Column:
    """Whether a text is followed by nothing that ends the member it is read as."""
    return F.from_json(F.concat(F.lit('{"value":'), json_text, F.lit("}")), "value STRING")["value"].isNotNull()


def parse_object(json_text: Column, schema: DataType) -> Column:
    """A text that is one JSON object, read as ``schema`` (a struct or map);
    null for anything else.

    The parser stops after the first value, so the text is read as the only
    element of an array: text after the object, or a second object, then
    makes the array invalid or longer. Only a ``]`` after the object could
    end that array early; a text that holds one there is read a second time
    as a member of an object, where a ``]`` is invalid.
    """
    options = {"allowSingleQuotes": "false"}
    whole = F.from_json(F.concat(F.lit("["), json_text, F.lit("]")), ArrayType(schema), options)
    alone = ~json_text.rlike(CLOSED_EARLY) | _stands_alone(json_text)
    return F.when((F.size(whole) == 1) & alone, F.get(whole, F.lit(0)))


def parse_string(json_text: Column) -> Column:
    """Content of a text that is one JSON string; null for anything else."""
    whole = F.from_json(F.concat(F.lit("["), json_text, F.lit("]")), ArrayType(StringType()), {"allowSingleQuotes": "false"})
    quoted = F.startswith(trim_whitespace(json_text), F.lit('"'))
    return F.when(quoted & (F.size(whole) == 1) & _stands_alone(json_text), F.get(whole, F.lit(0)))


def parse_post(value: Column, schema: StructType = schemas.POST_ID_TEXT) -> Column:
    """Parse a post record value (binary or string) into a struct."""
    return parse_object(as_text(value), schema)


def object_keys(json_text: Column) -> Column:
    """Top-level member names of a JSON object; null when not an object."""
    return F.map_keys(parse_object(json_text, MapType(StringType(), StringType())))


def trim_whitespace(col: Column) -> Column:
    """Trim surrounding white space, line ends included."""
    return F.btrim(col, F.lit(WHITESPACE))
