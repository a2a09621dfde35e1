"""Serialize and strictly parse playlist snapshot JSON documents.

`from_json` is lenient in two ways that would let corrupt files through: it ignores content after the first
value, and it coerces any value to a string in string fields. `parse_document` rejects both cases.
"""

import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from tracklake.functions.columns import bind, is_distinct_from
from tracklake.schema import (
    SNAPSHOT_DOCUMENT_SCHEMA,
    STANDARD_FORMAT,
    STRING,
    SnapshotFormat,
    build_struct,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}

# A Unicode-escaped letter, digit or underscore, which could make a regex search miss a field name.
_ESCAPED_LETTER_PATTERN = r"\\u00[3-7]"

# Spark parses up to 1,000 JSON nesting levels, and the envelope uses two. Deeper input gets its own rejection reason.
MAX_DEPTH = 998
TOO_DEEP = "too_deep"


def serialize_snapshot() -> Column:
    """Serialize the current snapshot row to single-line JSON, including null fields."""
    return F.to_json(F.struct(*SNAPSHOT_DOCUMENT_SCHEMA.names), _KEEP_NULLS_OPTIONS)


def parse_document(content: Column, form: SnapshotFormat = STANDARD_FORMAT) -> Column:
    """Parse a snapshot. Return null unless it is a single JSON object that matches the schema and has non-null `items`.

    The result is cast to the standard snapshot schema regardless of the input format.
    """
    schema = form.document
    validated = bind(
        _parse(content, schema),
        lambda document: F.when(
            ~_has_type_coercion(content, document, schema), document
        ),
    )
    return validated.cast(SNAPSHOT_DOCUMENT_SCHEMA)


def parse_variant(content: Column) -> Column:
    """Parse the content as a variant. Return null unless it is exactly one JSON value."""

    def extract_single_value(entries: Column) -> Column:
        sentinels = F.transform(
            entries, lambda entry: F.try_variant_get(entry, "$.mark", "string")
        )
        return F.when(_has_valid_sentinels(sentinels, content), F.get(entries, 1))

    return bind(
        F.try_variant_get(
            F.try_parse_json(_wrap_with_sentinels(content)),
            "$.entries",
            "array<variant>",
        ),
        extract_single_value,
    )


def is_too_deep(content: Column) -> Column:
    """Check whether the nesting depth exceeds `MAX_DEPTH`, ignoring brackets inside strings."""
    brackets = F.split(
        F.regexp_replace(content, r'(?s)"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++', ""), ""
    )

    def update_depth(depth: Column, bracket: Column) -> Column:
        return F.when(
            (depth > MAX_DEPTH) | bracket.isin("[", "{"), depth + 1
        ).otherwise(depth - 1)

    return F.aggregate(brackets, F.lit(0), update_depth) > MAX_DEPTH


def _wrap_with_sentinels(content: Column) -> Column:
    """Wrap the content in a JSON array between two sentinels. They contain its hash, so it cannot forge one."""
    return bind(
        F.concat(F.lit('{"mark":"'), F.md5(content), F.lit('"}')),
        lambda sentinel: F.concat(
            F.lit('{"entries":['),
            F.concat_ws(",", sentinel, content, sentinel),
            F.lit("]}"),
        ),
    )


def _has_valid_sentinels(sentinels: Column, content: Column) -> Column:
    return (
        (F.array_size(sentinels) == 3)
        & (F.get(sentinels, 0) == F.get(sentinels, 2))
        & (F.get(sentinels, 2) == F.md5(content))
    )


def _parse(content: Column, schema: StructType) -> Column:
    def extract_document(parsed: Column) -> Column:
        document = F.get(parsed["entries"], 1)
        is_well_formed = parsed["corrupt"].isNull() & _has_valid_sentinels(
            parsed["entries"]["mark"], content
        )
        return F.when(
            is_well_formed & document["items"].isNotNull(), document.dropFields("mark")
        )

    envelope_schema = build_struct(
        entries=ArrayType(build_struct(schema, mark=STRING)), corrupt=STRING
    )
    return bind(
        F.from_json(
            _wrap_with_sentinels(content), envelope_schema, _STRICT_JSON_OPTIONS
        ),
        extract_document,
    )


def _has_type_coercion(content: Column, document: Column, schema: StructType) -> Column:
    """Check whether any string field in the parsed document was coerced from another JSON type.

    A regex pre-filter rules out nearly all documents. The rest are reparsed with their original types and compared.
    """
    names_pattern = "|".join(map(re.escape, sorted(set(_text_fields(schema)))))
    needs_reparse = content.rlike(
        rf'"(?:{names_pattern})"\s*+:\s*+[^"n]'
    ) | content.rlike(_ESCAPED_LETTER_PATTERN)
    uncoerced = _parse(content, _text_as_variant(schema))
    return needs_reparse & is_distinct_from(
        F.to_json(uncoerced, _KEEP_NULLS_OPTIONS),
        F.to_json(document, _KEEP_NULLS_OPTIONS),
    )


def _text_fields(data_type: DataType) -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _text_fields(data_type.elementType)
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from (
                [field.name]
                if field.dataType == STRING
                else _text_fields(field.dataType)
            )


def _text_as_variant(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_text_as_variant(data_type.elementType))
    if isinstance(data_type, StructType):
        return build_struct(
            **{field.name: _text_as_variant(field.dataType) for field in data_type}
        )
    return VariantType() if data_type == STRING else data_type
