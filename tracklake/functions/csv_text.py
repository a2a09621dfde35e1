"""The interchange CSV dialect, and expressions that serialize and parse a whole file as a single string.

Spark's CSV reader skips blank lines, tolerates unclosed quotes and does not expose record numbers. The loader
must detect the first two and report the third, so it splits the text with regular expressions.
All quantifiers are possessive, so matching takes linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss'+00:00'",
}
WRITE_OPTIONS = {**_DIALECT, "emptyValue": ""}
READ_OPTIONS = {**_DIALECT, "multiLine": "true", "mode": "FAILFAST"}

# Matches a quoted field up to, but not including, its closing quote.
_QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'

# A record may contain unquoted text, quoted fields, literal quotes and bare CRs. Only a leading quote opens a quoted field.
_RECORD_PATTERN = rf'\G(?!\z)((?:[^"\r\n]++|(?<![^,\n]){_QUOTED_PREFIX_PATTERN}"?+|"|\r(?!\n))*+)(?:\r?\n|\z)'

# A field is valid if it is unquoted or ends with its closing quote.
_VALID_FIELD_PATTERN = rf'(?:{_QUOTED_PREFIX_PATTERN}"|(?!")[^,]*+)'
_VALID_RECORD_PATTERN = rf"\A{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN})*+\z"


def to_csv_document(records: Column, schema: StructType) -> Column:
    """Serialize an array of structs to CSV text with a header and one record per struct."""
    lines = F.transform(records, lambda record: F.to_csv(record, WRITE_OPTIONS))
    return F.concat_ws("\n", F.lit(",".join(schema.names)), lines, F.lit(""))


def split_records(content: Column) -> Column:
    """Split CSV text into raw records, skipping the header. An unclosed quote consumes the rest of the file."""
    return F.filter(
        F.regexp_extract_all(content, F.lit(_RECORD_PATTERN)),
        lambda _, index: index > 0,
    )


def split_fields(record: Column) -> Column:
    """Split a record into values, mapping empty fields to null. Return null if the quoting is malformed."""
    raw_fields = F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(_VALID_RECORD_PATTERN),
        F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(rf"\G({_VALID_FIELD_PATTERN}),")
        ),
    )
    return F.transform(raw_fields, _unquote_field)


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~field.isin("", '""'), F.when(field.startswith('"'), unquoted).otherwise(field)
    )
