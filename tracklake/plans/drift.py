"""Field inventory of raw JSON documents, used to detect schema drift in API responses."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.columns import case_when
from tracklake.functions.snapshot_json import TOO_DEEP, is_too_deep, parse_variant
from tracklake.operators.combine import union_all
from tracklake.session import temporary_defaults
from tracklake.sources.scratch import materialize_with_metrics

# Deep enough for the declared schema. More deeply nested values are deferred to the next pass.
_LEVELS_PER_PASS = 8
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}
_ENTRY_SCHEMA = "struct<field_path:string, json_type:string, value:variant>"


def build_field_inventory(files: DataFrame) -> DataFrame:
    """Return the occurrence count, document count and first arrival time of each JSON path and type.

    Only files that contain a single JSON object are included. Documents that exceed the nesting limit
    of Spark's parser are counted under an empty path with the type `too_deep`.
    """
    with temporary_defaults(files.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        counts_by_document = union_all(_iter_field_counts(files))
    return (
        counts_by_document.filter(F.isnotnull("json_type"))
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("count").alias("occurrences"),
            F.count_distinct("file_path").alias("documents"),
            F.min("arrived_at").alias("first_arrived_at"),
        )
    )


def _iter_field_counts(files: DataFrame) -> Iterator[DataFrame]:
    """Yield per-document field counts, several nesting levels per pass, until all values are expanded."""
    content = F.col("content")
    too_deep_entries = F.when(
        is_too_deep(content), F.array(_build_entry(F.lit(""), kind=F.lit(TOO_DEEP)))
    )
    root_entries = F.coalesce(
        _get_object_entries(parse_variant(content), F.lit("")), too_deep_entries
    )
    entries = files.select(
        "file_path", "arrived_at", F.lit(1).alias("count"), F.inline_outer(root_entries)
    )
    while True:
        for _ in range(_LEVELS_PER_PASS):
            entries = _expand_one_level(entries)
        grouped = entries.groupBy(
            "file_path",
            "arrived_at",
            "field_path",
            "json_type",
            F.to_json("value").alias("value"),
        )
        counts, metrics = materialize_with_metrics(
            grouped.agg(F.sum("count").alias("count")), unopened=F.count("value")
        )
        yield counts
        if not metrics["unopened"]:
            return
        entries = counts.filter(F.isnotnull("value")).withColumn(
            "value", F.parse_json("value")
        )


def _expand_one_level(entries: DataFrame) -> DataFrame:
    """Replace each unexpanded `value` with a row for its type and an unexpanded row per member or array element."""
    path = F.col("field_path")
    value = F.col("value")
    json_type = F.col("json_type")
    scalar_types = F.create_map(
        *map(F.lit, ["VOID", "null", "STRING", "string", "BOOLEAN", "boolean"])
    )
    elements = F.transform(
        value.try_cast("array<variant>"),
        lambda x: _build_entry(F.concat(path, F.lit("[]")), x),
    )
    inferred_type = case_when(
        [
            (value.isNull(), json_type),
            (F.isnotnull("members"), "object"),
            (F.isnotnull("entries"), "array"),
        ]
    ).otherwise(F.coalesce(scalar_types[F.schema_of_variant(value)], F.lit("number")))
    expanded = entries.withColumns(
        {
            "members": _get_object_entries(value, F.concat(path, F.lit("."))),
            "entries": elements,
        }
    )
    rows = F.array_append(
        F.coalesce("members", "entries", F.array()),
        _build_entry(path, kind=inferred_type),
    )
    return expanded.select("file_path", "arrived_at", "count", F.inline_outer(rows))


def _get_object_entries(value: Column, prefix: Column) -> Column:
    """Return the members of a JSON object as unexpanded entries, or null if the value is not an object."""
    members = F.map_entries(value.try_cast("map<string, variant>"))
    return F.transform(
        members,
        lambda member: _build_entry(F.concat(prefix, member["key"]), member["value"]),
    )


def _build_entry(
    path: Column, value: Column | None = None, kind: Column | None = None
) -> Column:
    return F.struct(path, F.lit(kind), F.lit(value)).cast(_ENTRY_SCHEMA)
