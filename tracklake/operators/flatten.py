"""Flatten nested snapshot documents into song, album and artist records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions.columns import deduplicate_array_by_key
from tracklake.functions.items import (
    album_record,
    artist_records,
    item_rejection_reason,
    song_record,
)
from tracklake.functions.snapshot_json import TOO_DEEP, is_too_deep, parse_document
from tracklake.operators.survivors import deduplicate_by_min
from tracklake.schema import (
    ALBUM,
    ARTIST,
    INT,
    SONG,
    STANDARD_FORMAT,
    STRING,
    Entity,
    SnapshotFormat,
    build_struct,
)

REJECT_SCHEMA = build_struct(item_index=INT, song_id=STRING, reason=STRING)


def flatten_documents(
    files: DataFrame, form: SnapshotFormat = STANDARD_FORMAT
) -> DataFrame:
    """Parse each file and add its records and rejects as columns, without a shuffle.

    Adds `readable`, the `rejects` array, and the record arrays `song`, `album` and `artist`. Every valid item
    produces a song. Albums and artists are deduplicated by id within each document, keeping the first occurrence.
    """
    items = F.col("items")
    validated_items = F.transform(
        F.coalesce(items, F.array()),
        lambda item, index: F.struct(
            index.alias("index"),
            item.alias("item"),
            item_rejection_reason(item).alias("fault"),
        ),
    )
    item_rejects = F.transform(
        F.filter("judged", lambda entry: entry["fault"].isNotNull()), _build_reject
    )
    reason = F.when(is_too_deep(F.col("content")), TOO_DEEP).otherwise("unreadable")
    document_rejects = F.array(
        F.struct(F.lit(None), F.lit(None), reason).cast(REJECT_SCHEMA)
    )
    return (
        files.withColumn("items", parse_document(F.col("content"), form)["items"])
        .withColumns({"readable": items.isNotNull(), "judged": validated_items})
        .withColumn(
            "sound", F.filter("judged", lambda entry: entry["fault"].isNull())["item"]
        )
        .select(
            *files.columns,
            "readable",
            F.when(F.col("readable"), item_rejects)
            .otherwise(document_rejects)
            .alias("rejects"),
            F.transform("sound", song_record).alias(SONG.name),
            deduplicate_array_by_key(
                F.transform("sound", album_record), ALBUM.id_column
            ).alias(ALBUM.name),
            deduplicate_array_by_key(
                F.flatten(F.transform("sound", artist_records)), ARTIST.id_column
            ).alias(ARTIST.name),
        )
    )


def extract_rejects(documents: DataFrame) -> DataFrame:
    """Return one row per unreadable document or invalid item in the flattened documents."""
    return documents.select("file_path", F.inline_outer("rejects")).filter(
        F.col("reason").isNotNull()
    )


def extract_batch_records(documents: DataFrame, entity: Entity) -> DataFrame:
    """Extract an entity's records as one batch, deduplicating albums and artists by id (first file path wins)."""
    records = documents.select("file_path", F.inline(entity.name))
    if entity != SONG:
        records = deduplicate_by_min(records, [entity.id_column], ["file_path"])
    return records.drop("file_path")


def _build_reject(entry: Column) -> Column:
    return F.struct(entry["index"], entry["item"]["track"]["id"], entry["fault"]).cast(
        REJECT_SCHEMA
    )
