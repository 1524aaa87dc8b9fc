"""The quoted TSV format used for snapshots, the history and exported tables.

Records are CRLF-terminated and fields are tab-delimited. A field containing a tab, quote, CR or LF
is double-quoted, with inner quotes doubled. Backslashes are not escape characters, empty lines are
skipped, an unclosed quote extends to the end of the file, and null is written as an empty field.
Text after a closing quote remains part of its field, and a quote in an unquoted field is literal.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_TERMINATOR = "\r\n"

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?+[^\t]*+'
_ENDS_INSIDE_QUOTES = rf'\A(?:{_FIELD}\t)*+"{_QUOTED_TEXT}\z'
_QUOTED_FIELD = rf'"(?<=\A"|\A\ufeff"|\t"|\r\n"){_QUOTED_TEXT}"?'
_NEXT_RECORD = rf'\G(?:\A\ufeff)?+(?:\r\n)*+((?:[^"\r]++|{_QUOTED_FIELD}|"|\r(?!\n))++)'


def format_record(columns: Sequence[str]) -> Column:
    """Serialize the given string columns as one TSV record, without the line terminator."""
    # Also quote fields with a leading byte order mark, which readers drop at the start of a file.
    field_exprs = [
        rf"""CASE WHEN `{name}` RLIKE r'[\t"\r\n]' OR startswith(`{name}`, '\ufeff')
             THEN concat('"', replace(`{name}`, '"', '""'), '"') ELSE coalesce(`{name}`, '') END"""
        for name in columns
    ]
    if len(field_exprs) == 1:
        return F.expr(f"""coalesce(nullif({field_exprs[0]}, ''), '""')""")
    return F.concat_ws("\t", *map(F.expr, field_exprs))


def format_header(column_names: Sequence[str]) -> str:
    return "\t".join(column_names) + RECORD_TERMINATOR


def count_records(file_text: Column, field_count: int) -> Column:
    """Count the records in a file that have exactly `field_count` fields, excluding the header."""
    valid_records = F.filter(
        split_records(file_text),
        lambda record, index: (index > 0)
        & (F.size(split_fields(record)) == field_count),
    )
    return F.size(valid_records).cast("long")


def split_records(file_text: Column) -> Column:
    """Split a file's text into records, dropping line terminators and any leading byte order mark."""
    return F.regexp_extract_all(file_text, F.lit(_NEXT_RECORD), 1)


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside an unclosed quoted field."""
    return line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES)


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted field values, without validating the field count."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit("\t"), record), F.lit(rf"\t({_FIELD})"), 1
    )
    unquoted_fields = F.transform(raw_fields, _unquote)
    return F.when(record.contains('"'), unquoted_fields).otherwise(
        F.split(record, "\t")
    )


def _unquote(field: Column) -> Column:
    quoted_text, trailing_text = (
        F.regexp_extract(field, f'(?s)"({_QUOTED_TEXT})"?(.*)', n) for n in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), trailing_text)
    return F.when(field.startswith('"'), unquoted).otherwise(field)
