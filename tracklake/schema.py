"""Explicit schemas for snapshots, files, staging tables and star schema tables. Schemas are never inferred."""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

# Declared maximum lengths of ids and of all other strings, in code points.
ID_LENGTH = 22
TEXT_LENGTH = 100


def get_declared_length(column: str) -> int:
    return ID_LENGTH if column.endswith("_id") else TEXT_LENGTH


def build_struct(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a struct from the fields of `schemas`, followed by `columns` as nullable fields."""
    base_fields = [column for schema in schemas for column in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's name, public schema, merge key and internal tracking columns."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    tracking: StructType = field(default_factory=StructType)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def attributes(self) -> list[str]:
        return [column for column in self.columns if column not in self.key]

    @property
    def stored_schema(self) -> StructType:
        return build_struct(self.schema, self.tracking)


_CREDITS_TYPE = ArrayType(build_struct(id=STRING, name=STRING, href=STRING))


@dataclass(frozen=True)
class SnapshotFormat:
    """Service-specific snapshot settings: the file name prefix and the key under `external_urls`."""

    prefix: str = "playlist_data"
    link_key: str = "web"

    @property
    def document(self) -> StructType:
        urls = build_struct(**{self.link_key: STRING})
        album = build_struct(
            id=STRING,
            name=STRING,
            release_date=STRING,
            total_tracks=INT,
            external_urls=urls,
            artists=_CREDITS_TYPE,
        )
        track = build_struct(
            id=STRING,
            name=STRING,
            duration_ms=LONG,
            popularity=INT,
            external_urls=urls,
            album=album,
            artists=_CREDITS_TYPE,
        )
        return build_struct(
            playlist_id=STRING,
            total=LONG,
            next_page=STRING,
            items=ArrayType(build_struct(added_at=STRING, track=track)),
        )


STANDARD_FORMAT = SnapshotFormat()
SNAPSHOT_DOCUMENT_SCHEMA = STANDARD_FORMAT.document
PLAYLIST_SNAPSHOTS = TableSpec(
    "playlist_snapshots",
    build_struct(
        build_struct(playlist_id=STRING, fetched_at=TIMESTAMP_NTZ),
        SNAPSHOT_DOCUMENT_SCHEMA[1:],
    ),
)

# Distributor deliveries, one row per delivered recording.
RELEASE_CREDITS = TableSpec(
    "release_credits",
    build_struct(
        credit_id=LONG,
        artist_id=STRING,
        artist_name=STRING,
        song_name=STRING,
        duration_ms=LONG,
        recording_id=LONG,
        label=STRING,
        country=STRING,
        delivered_at=TIMESTAMP_NTZ,
    ),
)

FILE_SCHEMA = build_struct(file_path=STRING, arrived_at=TIMESTAMP_NTZ, content=STRING)

# In the unversioned base data, raw file paths are unique, while CSV files have one row per arrival of a path.
RAW_FILES = TableSpec(
    "raw_files", FILE_SCHEMA, ("file_path",), build_struct(revision=LONG)
)
CSV_FILES = TableSpec("csv_files", FILE_SCHEMA, tracking=build_struct(revision=LONG))

# Schemas of the three intermediate CSV files, in file column order.
ALBUM_FIELDS = build_struct(
    album_id=STRING, name=STRING, release_date=DATE, total_tracks=LONG, url=STRING
)
ARTIST_FIELDS = build_struct(artist_id=STRING, artist_name=STRING, external_url=STRING)
SONG_FIELDS = build_struct(
    song_id=STRING,
    song_name=STRING,
    duration_ms=LONG,
    url=STRING,
    popularity=LONG,
    song_added=TIMESTAMP_NTZ,
    album_id=STRING,
    artist_id=STRING,
)
LINEAGE_FIELDS = build_struct(
    src_file=STRING, src_ts=TIMESTAMP_NTZ, loaded_at=TIMESTAMP_NTZ
)

STAGING_ALBUMS = TableSpec("staging_albums", build_struct(ALBUM_FIELDS, LINEAGE_FIELDS))
STAGING_ARTISTS = TableSpec(
    "staging_artists", build_struct(ARTIST_FIELDS, LINEAGE_FIELDS)
)
STAGING_SONGS = TableSpec("staging_songs", build_struct(SONG_FIELDS, LINEAGE_FIELDS))

DIM_ALBUMS = TableSpec(
    "dim_albums", ALBUM_FIELDS, ("album_id",), build_struct(version_ts=TIMESTAMP_NTZ)
)
DIM_ARTISTS = TableSpec(
    "dim_artists", ARTIST_FIELDS, ("artist_id",), build_struct(version_ts=TIMESTAMP_NTZ)
)
DIM_SONGS = TableSpec(
    "dim_songs",
    build_struct(song_id=STRING, song_name=STRING, duration_ms=LONG, url=STRING),
    ("song_id",),
    build_struct(version_ts=TIMESTAMP_NTZ),
)
FACT_SONGS = TableSpec(
    "fact_songs",
    build_struct(
        song_id=STRING,
        album_id=STRING,
        artist_id=STRING,
        popularity=LONG,
        duration_ms=LONG,
        song_added=TIMESTAMP_NTZ,
    ),
    ("song_id", "album_id", "artist_id"),
    build_struct(inserted_at=TIMESTAMP_NTZ),
)

STAGING_TABLES = (STAGING_ALBUMS, STAGING_ARTISTS, STAGING_SONGS)
STAR_TABLES = (DIM_ALBUMS, DIM_ARTISTS, DIM_SONGS, FACT_SONGS)
WAREHOUSE_TABLES = STAGING_TABLES + STAR_TABLES


@dataclass(frozen=True)
class Entity:
    """A record type with its CSV prefix and schema, staging table and dimension table."""

    name: str
    csv_prefix: str
    fields: StructType
    staging: TableSpec
    dimension: TableSpec

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def name_column(self) -> str:
        return self.fields[1].name


# The transform writes each entity's files under these prefixes, and the loader reads them from there.
ALBUM = Entity(
    "album",
    "transformed_data/album_data/album_transformed_",
    ALBUM_FIELDS,
    STAGING_ALBUMS,
    DIM_ALBUMS,
)
ARTIST = Entity(
    "artist",
    "transformed_data/artist_data/artist_transformed_",
    ARTIST_FIELDS,
    STAGING_ARTISTS,
    DIM_ARTISTS,
)
SONG = Entity(
    "song",
    "transformed_data/songs_data/song_transformed_",
    SONG_FIELDS,
    STAGING_SONGS,
    DIM_SONGS,
)

ENTITIES = (ALBUM, ARTIST, SONG)
