"""Record-level validation of interchange CSV files. Each file is validated within a single row, without a shuffle."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.columns import any_of, bind, case_when
from tracklake.functions.csv_text import split_fields, split_records
from tracklake.functions.paths import (
    extract_csv_entity,
    extract_csv_timestamp,
    whole_file,
)
from tracklake.functions.values import is_malformed, parse_value
from tracklake.schema import ENTITIES, STRING, Entity, get_declared_length
from tracklake.sources.scratch import materialize


def filter_by_entity_prefix(
    arrivals: DataFrame, entities: Sequence[Entity]
) -> DataFrame:
    return arrivals.filter(
        any_of(F.col("file_path").startswith(entity.csv_prefix) for entity in entities)
    )


def get_first_arrivals(arrivals: DataFrame) -> DataFrame:
    """Deduplicate by file path, keeping the earliest arrival and ignoring later writes."""
    return arrivals.groupBy("file_path").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.min_by("content", "arrived_at").alias("content"),
    )


def validate_files(
    files: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return one row per file with `file_path`, `arrived_at`, `entity`, `src_ts`, `status` and its validated records.

    `sound` contains valid records as string arrays. `bad` contains invalid records, with `record_number`,
    `reason`, `column_name` and `record_text`. The status is 'loaded' if all records are valid, 'rejected'
    if any are invalid, and 'ignored' if the path is not a timestamped file for one of `entities`.
    """
    path = F.col("file_path")

    def find_first_error(fields: Column) -> Column:
        return case_when(
            (
                F.col("entity") == entity.name,
                case_when(_build_validation_rules(fields, entity)),
            )
            for entity in entities
        )

    def validate_record(text: Column, index: Column) -> Column:
        return bind(
            split_fields(text),
            lambda fields: F.struct(
                index.alias("index"),
                text.alias("text"),
                fields.alias("fields"),
                find_first_error(fields).alias("fault"),
            ),
        )

    def build_error_record(record: Column) -> Column:
        return F.struct(
            (record["index"] + 1).cast("bigint").alias("record_number"),
            record["fault"]["reason"].alias("reason"),
            record["fault"]["column_name"].alias("column_name"),
            record["text"].alias("record_text"),
        )

    status = (
        F.when(F.isnull("entity"), "ignored")
        .when(F.array_size("bad") > 0, "rejected")
        .otherwise("loaded")
    )
    return (
        files.withColumns(
            {
                "entity": extract_csv_entity(path, entities),
                "src_ts": extract_csv_timestamp(path),
            }
        )
        .withColumn(
            "records",
            F.when(
                F.isnotnull("entity"),
                F.transform(split_records(F.col("content")), validate_record),
            ),
        )
        .select(
            "file_path",
            "arrived_at",
            "entity",
            "src_ts",
            F.filter("records", lambda record: record["fault"].isNull())[
                "fields"
            ].alias("sound"),
            F.transform(
                F.filter("records", lambda record: record["fault"].isNotNull()),
                build_error_record,
            ).alias("bad"),
        )
        .withColumn("status", status)
    )


def consolidate_file_parts(validated_files: DataFrame) -> DataFrame:
    """Give all validated parts of a file the same path, status and arrival time, with consecutive record numbers.

    The result is independent of how a run was split into parts. Each part remains a separate row, and only
    per-part totals are shuffled.
    """
    path = F.col("file_path")
    is_part = whole_file(path) != path
    parts = validated_files.filter(is_part)
    if parts.isEmpty():
        return validated_files
    file_window = Window.partitionBy(whole_file(path))
    record_count = F.array_size("sound") + F.array_size("bad")
    part_metadata = parts.select(
        path,
        # 'rejected' sorts after 'loaded', so one rejected part rejects the whole file.
        F.max("status").over(file_window).alias("status"),
        F.max("arrived_at").over(file_window).alias("arrived_at"),
        (F.sum(record_count).over(file_window.orderBy(path)) - record_count).alias(
            "earlier"
        ),
    )
    renumbered = F.transform(
        "bad",
        lambda record: record.withField(
            "record_number", record["record_number"] + F.col("earlier")
        ),
    )
    parts_with_metadata = parts.drop("status", "arrived_at").join(
        materialize(part_metadata), "file_path"
    )
    consolidated = parts_with_metadata.withColumns(
        {"file_path": whole_file(path), "bad": renumbered}
    )
    return validated_files.filter(~is_part).unionByName(consolidated.drop("earlier"))


def build_staging_rows(
    validated_files: DataFrame, entity: Entity, status: str
) -> DataFrame:
    """Parse the valid records of files with the given `entity` and `status` into typed rows with lineage columns."""
    records = validated_files.filter(F.col("entity") == entity.name).withColumn(
        "fields", F.explode(F.when(F.col("status") == status, F.col("sound")))
    )
    return records.select(
        *(
            parse_value(F.get("fields", position), column.dataType).alias(column.name)
            for position, column in enumerate(entity.fields)
        ),
        F.col("file_path").alias("src_file"),
        "src_ts",
        F.col("arrived_at").alias("loaded_at"),
    )


def bad_records(validated_files: DataFrame) -> DataFrame:
    """Return one row per invalid record. `inline_outer` stops Spark from re-parsing files to filter empty arrays."""
    return validated_files.select("file_path", F.inline_outer("bad")).filter(
        F.col("reason").isNotNull()
    )


def _build_validation_rules(
    fields: Column, entity: Entity
) -> Iterator[tuple[Column, Column]]:
    """Yield (failure condition, error) pairs for a record, in priority order."""

    def build_error(reason: str, column_name: str | None) -> Column:
        return F.struct(
            F.lit(reason).alias("reason"),
            F.lit(column_name).cast(STRING).alias("column_name"),
        )

    yield ~F.array_size(fields).eqNullSafe(len(entity.fields)), build_error(
        "field_count", None
    )
    yield F.get(fields, 0).isNull(), build_error("null_key", entity.id_column)
    for position, column in enumerate(entity.fields):
        text = F.get(fields, position)
        if column.dataType == STRING:
            yield F.length(text) > get_declared_length(column.name), build_error(
                "too_long", column.name
            )
        else:
            yield is_malformed(text, column.dataType), build_error(
                "bad_value", column.name
            )
