"""Columns that must be computed once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``df.withColumn(name, expr)``, evaluated once per row.

    The optimizer substitutes a projected expression into every filter and
    expression that uses it, so an expensive one (a JSON parse) would run
    once per use.  Producing the column through a one-element ``inline``
    generator makes it an input of the later steps instead.
    """
    fields = [F.col(c) for c in df.columns if c != name] + [expr.alias(name)]
    return df.select(F.inline(F.array(F.struct(*fields))))


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


#: A JSON number that isn't followed by more of a word or by a colon, which would make it a key.
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?(?!\s*:)"


def quoted_numbers(text: Column) -> Column:
    """JSON text with its numbers as strings, so that a parser keeps the digits that were sent.

    Strings are told apart by their quotes, once escaped quotes are out of the
    way.  Text that is not valid JSON does not become so.
    """
    # Neither control character can stand in JSON, so text that has one stays as it is, and invalid.
    plain = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))
    outside = F.transform(
        F.split(plain, '"'),
        lambda part, i: F.when(i % 2 == 0, F.regexp_replace(part, _NUMBER, '"$0"')).otherwise(part),
    )
    quoted = F.replace(F.replace(F.array_join(outside, '"'), F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))
    return F.when(text.contains("\x01") | text.contains("\x02"), text).otherwise(quoted)


def with_json_object(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add the JSON object in ``text`` as a string map, parsed once; NULL for anything else.

    The text is read as the only element of an array, which fails when more
    text or a second object follows.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", STRICT_JSON)
    parsed = with_column_once(df, name, listed)
    return parsed.withColumn(name, F.when(F.size(name) == 1, F.col(name)[0]))
