"""Raw-layer queries, from landing the music service's API responses to writing CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.paths import is_pending
from tracklake.operators.combine import union_all
from tracklake.operators.flatten import flatten_documents
from tracklake.plans import drift, landing, monitoring, replay, transform
from tracklake.schema import (
    ENTITIES,
    LONG,
    PLAYLIST_SNAPSHOTS,
    RAW_FILES,
    STANDARD_FORMAT,
    Entity,
    SnapshotFormat,
)
from tracklake.sources.csv_folder import read_csv
from tracklake.sources.warehouse import Warehouse
from tracklake.streaming import ingest
from tracklake.streaming.runner import await_all


def land_playlist_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each playlist response as a JSON document in the pending folder, and describe the stored files."""
    warehouse = Warehouse(spark, data_dir)
    branch = warehouse.branch()
    landing.land_snapshots(
        warehouse.read(PLAYLIST_SNAPSHOTS), branch.raw_store(), branch
    )
    return landing.describe_documents(branch.raw_store().files())


def archive_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive everything in the pending folder, and list the store's files with sizes and checksums."""
    raw_store = Warehouse(spark, data_dir).branch(RAW_FILES).raw_store()
    moves_df = landing.archive_pending_folder(raw_store)
    files_df = raw_store.files().select(
        "file_path",
        F.octet_length("content").cast(LONG).alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )
    return files_df.join(moves_df, "file_path", "left").select(
        "file_path", "moved_from", "size_bytes", "sha256"
    )


def quarantine_raw_items(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine malformed pending documents and invalid items, each with its rejection reason."""
    warehouse = Warehouse(spark, data_dir)
    return transform.quarantine_rejects(
        flatten_documents(_read_pending_files(warehouse)),
        warehouse.branch(),
        strict=strict,
    )


def transform_pending_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform all pending snapshots to CSV in one run, archive them, and read the records back."""
    branch = Warehouse(spark, data_dir).branch(RAW_FILES)
    output_dir = branch.folder.path("files")
    run_stamps = transform.transform_pending(branch.raw_store(), output_dir, branch)
    records_df = union_all(
        _to_common_schema(read_csv(spark, entity, output_dir, run_stamps), entity)
        for entity in ENTITIES
    )
    return _move_columns_to_front(records_df, "entity", "id", "name", "url")


def replay_raw_archive(
    spark: SparkSession, data_dir: str, form: SnapshotFormat = STANDARD_FORMAT
) -> DataFrame:
    """Rebuild staging from all archived and pending snapshots, timestamped by file name, and return the records."""
    warehouse = Warehouse(spark, data_dir)
    branch = warehouse.branch()
    replay.replay_archive(warehouse.raw_store(), branch, form)
    records_df = union_all(
        _to_common_schema(branch.read(entity.staging), entity) for entity in ENTITIES
    )
    renamed_df = records_df.withColumnRenamed("src_file", "file_name").drop("loaded_at")
    return _move_columns_to_front(
        renamed_df, "entity", "file_name", "src_ts", "id", "name", "url"
    )


def transform_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform and archive each snapshot file as it arrives, and return the log of per-file outcomes."""
    branch = Warehouse(spark, data_dir).branch(RAW_FILES)
    await_all(ingest.start_transform(branch.raw_store(), branch.csv_store(), branch))
    return branch.read(ingest.TRANSFORM_LOG)


def raw_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path and type in the pending snapshots to detect upstream schema drift."""
    return drift.build_field_inventory(_read_pending_files(Warehouse(spark, data_dir)))


def extract_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each playlist's hourly extract: failed requests, missed hours and truncated responses."""
    return monitoring.find_extraction_gaps(
        Warehouse(spark, data_dir).read(PLAYLIST_SNAPSHOTS)
    )


def _read_pending_files(warehouse: Warehouse) -> DataFrame:
    return warehouse.raw_store().files().filter(is_pending(F.col("file_path")))


def _to_common_schema(df: DataFrame, entity: Entity) -> DataFrame:
    column_mapping = {
        entity.id_column: "id",
        entity.name_column: "name",
        "external_url": "url",
    }
    return df.withColumnsRenamed(column_mapping).withColumn(
        "entity", F.lit(entity.name)
    )


def _move_columns_to_front(df: DataFrame, *leading_columns: str) -> DataFrame:
    return df.select(
        *leading_columns,
        *(column for column in df.columns if column not in leading_columns)
    )
