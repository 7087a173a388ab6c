"""Column expressions for parsing CSV text.

Spark's CSV reader applies one header to all files in a scan, silently repairs malformed quoting and
does not number records. Deliveries need per-file headers, quote validation and record order,
so they are split with the regexes below.

Commas separate fields and LF or CRLF ends a record. A field that starts with a double quote may
contain commas, line breaks and doubled quotes. Elsewhere quotes and backslashes are literal text.
All quantifiers are possessive, which keeps matching linear and avoids stack overflows on long fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmart.functions.parsing import is_full_match

_BYTE_ORDER_MARK = r"\x{FEFF}"
_UNCLOSED_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?>{_UNCLOSED_QUOTED_FIELD}"|(?!")[^,]*+)'

# These two patterns tolerate malformed quoting, so that a bad record can still be delimited and reported.
_FIELD_IN_FILE = rf'(?:{_UNCLOSED_QUOTED_FIELD}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_FIELD_IN_LINE = rf'(?>{_UNCLOSED_QUOTED_FIELD}"|(?!"))[^,]*+'


def split_records(file_content: Column) -> Column:
    """Split a file into records, dropping any leading byte-order mark and empty lines."""
    record_pattern = rf"(?:\A{_BYTE_ORDER_MARK})?+({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)(?:\r?\n|\z)"
    return F.array_remove(
        F.regexp_extract_all(file_content, F.lit(record_pattern), 1), ""
    )


def first_undecodable_line(file_content: Column) -> Column:
    """Return the 1-based number of the first line with invalid UTF-8, or null if all lines are valid."""
    # Splitting as UTF-8 would replace invalid bytes, so decode as ISO-8859-1, which preserves every byte.
    lines = F.split(F.decode(file_content.cast("binary"), "ISO-8859-1"), "\n")
    decodable = F.transform(
        lines, lambda line: F.is_valid_utf8(F.encode(line, "ISO-8859-1").cast("string"))
    )
    return F.when(
        ~F.is_valid_utf8(file_content.cast("string")),
        F.array_position(decodable, False),
    )


def is_well_quoted(record: Column) -> Column:
    """Check that a record has no unclosed quoted field and no text after a closing quote."""
    return ~record.contains('"') | is_full_match(record, rf"{_FIELD}(?:,{_FIELD})*+")


def split_fields(record: Column) -> Column:
    """Split a correctly quoted record into unquoted but otherwise unchanged values."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def leaves_quote_open(line: Column, starts_quoted: bool) -> Column:
    """Check whether a physical line ends inside a quoted field, given whether it starts inside one."""
    text = F.concat(F.lit('"'), line) if starts_quoted else line
    ends_quoted = is_full_match(
        text, rf"(?:{_FIELD_IN_LINE},)*+{_UNCLOSED_QUOTED_FIELD}"
    )
    return F.when(line.contains('"'), ends_quoted).otherwise(starts_quoted)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
