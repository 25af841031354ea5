"""Column expressions for parsing and serializing a single CSV line.

Spark's ``from_csv`` needs one schema for all rows and hides unclosed quotes and wrong field counts. Landed
files have different headers and malformed records must be identified, so lines are split by regex instead.
A quote is only special at the start of a field, embedded quotes are escaped by doubling, and backslashes are literal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD_PATTERN = rf'"{_QUOTED_CONTENT_PATTERN}"[^,]*+'
_NEXT_FIELD_PATTERN = rf",({_QUOTED_FIELD_PATTERN}|[^,]*+)"
_BALANCED_QUOTES_PATTERN = rf'\A(?:,(?:{_QUOTED_FIELD_PATTERN}|(?!")[^,]*+))*+\z'
_QUOTED_PREFIX_PATTERN = rf'(?s)\A(?:"({_QUOTED_CONTENT_PATTERN})")?(.*)'


def _unquote_field(field: Column) -> Column:
    content, suffix = (
        F.regexp_extract(field, _QUOTED_PREFIX_PATTERN, group) for group in (1, 2)
    )
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, removing enclosing quotes and preserving whitespace."""
    fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_NEXT_FIELD_PATTERN)),
        _unquote_field,
    )
    return F.when(line.contains('"'), fields).otherwise(F.split(line, ","))


def quotes_closed(line: Column) -> Column:
    """Return whether every quoted field is closed on the same line."""
    return ~line.contains('"') | F.concat(F.lit(","), line).rlike(
        _BALANCED_QUOTES_PATTERN
    )


def split_fields_sql(line: str) -> str:
    """Return the SQL equivalent of ``split_fields`` for use in a view. It yields null unless ``quotes_closed``."""
    content, suffix = (
        f"regexp_extract(field, r'{_QUOTED_PREFIX_PATTERN}', {group})"
        for group in (1, 2)
    )
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN ',' || {line} RLIKE r'{_BALANCED_QUOTES_PATTERN}' THEN transform(
            regexp_extract_all(',' || {line}, r'{_NEXT_FIELD_PATTERN}'),
            field -> if(startswith(field, '"'), replace({content}, '""', '"') || {suffix}, field))
    END"""


def get_field_by_index(fields: Column, index: Column | int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or missing."""
    return F.nullif(F.get(fields, index), F.lit(""))


def get_field_by_name(fields: Column, header: Column, name: str) -> Column:
    """Return the field for an exact header name, or null if it is empty or the name is not in the header."""
    return get_field_by_index(fields, F.array_position(header, name).cast("int") - 1)


def _quote_if_needed(value: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike(r'[,"\r\n]'), quoted).otherwise(
        F.coalesce(value, F.lit(""))
    )


def join_fields(*values: Column) -> Column:
    """Serialize string values as a CSV record, quoting only those that contain a comma, quote or line break."""
    return F.concat_ws(",", *map(_quote_if_needed, values))
