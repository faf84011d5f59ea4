"""Parsing and escaping for TSV with quoted fields.

A field that starts with a quote may contain tabs and line breaks up to the next unescaped quote
(quotes are escaped by doubling). Text after the closing quote is appended to the field. An unclosed
quote extends to the end of the input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    when,
)

# Possessive quantifiers prevent backtracking, keeping matching linear and stack depth constant.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"[^\t\r\n]*+"
_FIELD = rf'(?>"{_QUOTED_CONTENT}"?+{_UNQUOTED_CONTENT}|{_UNQUOTED_CONTENT})'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:\t{_FIELD})*+"


def split_records(file_content: Column | str) -> Column:
    """Split file content into non-empty records, excluding line terminators."""
    return regexp_extract_all(file_content, lit(_RECORD), 0)


def split_fields(record: Column | str) -> Column:
    """Split a record into fields, preserving their quotes."""
    return regexp_extract_all(concat(lit("\t"), record), lit(rf"\t({_FIELD})"), 1)


def has_unclosed_quote(field: Column) -> Column:
    """Return whether the field has an opening quote but no closing quote."""
    return field.rlike(rf'\A"{_QUOTED_CONTENT}\z')


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Return whether a line ends inside a quoted field, given whether it starts inside one."""
    normalized_line = concat(lit('"'), line) if starts_inside else line
    return normalized_line.rlike(rf'\A(?:{_FIELD}\t)*+"{_QUOTED_CONTENT}\z')


def quote(text: Column | str) -> Column:
    """Quote a string and escape embedded quotes. Null becomes an empty field."""
    quote_char = lit('"')
    return coalesce(
        concat(quote_char, replace(text, quote_char, lit('""')), quote_char), lit("")
    )


def unquote(field: Column) -> Column:
    """Remove a quoted field's enclosing quotes and unescape embedded quotes."""
    content, suffix = (
        regexp_extract(field, rf'(?s)\A"({_QUOTED_CONTENT})"(.*)', group)
        for group in (1, 2)
    )
    unquoted = concat(replace(content, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)
