"""Table specifications for the staging and star tables.

Each table is described once: its columns and types, the columns that may
never hold NULL, its declared key and its physical layout.  The same spec
drives table creation, the casts applied on insert, required-column checks and
how rows are placed and sorted when written.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _type_of(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


@dataclass(frozen=True)
class TableSpec:
    name: str
    ddl: str
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    bucket_by: str | None = None
    sort_by: tuple[str, ...] = ()
    replicated: bool = False
    identity: str | None = None
    description: str = ""

    @property
    def schema(self) -> T.StructType:
        fields = []
        for part in re.split(r",(?![^()]*\))", self.ddl):
            name, type_name = part.split()
            fields.append(T.StructField(name, _type_of(type_name), True))
        return T.StructType(fields)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


# Staging columns in load order.  The i-th manifest path fills the i-th column.
STAGING_EVENTS = TableSpec(
    name="staging_events",
    ddl=(
        "artist string, auth string, firstName string, gender string, itemInSession int, "
        "lastName string, length double, level string, location string, method string, "
        "page string, registration double, sessionId int, song string, status int, "
        "ts timestamp_ntz, userAgent string, userId int"
    ),
    description="One row per app log record, typed but otherwise as logged.",
)

STAGING_SONGS = TableSpec(
    name="staging_songs",
    ddl=(
        "artist_id string, artist_latitude double, artist_location string, "
        "artist_longitude double, artist_name string, duration double, num_songs int, "
        "song_id string, title string, year int"
    ),
    description="One row per song metadata record.",
)

SONGPLAYS = TableSpec(
    name="songplays",
    ddl=(
        "songplay_id bigint, start_time timestamp_ntz, user_id int, song_id string, "
        "artist_id string, session_id int, location string, user_agent string"
    ),
    required=("songplay_id",),
    key=("songplay_id",),
    bucket_by="song_id",
    sort_by=("song_id", "artist_id"),
    identity="songplay_id",
    description="An event paired with one catalogue song of the same artist name.",
)

USERS = TableSpec(
    name="users",
    ddl="user_id int, first_name string, last_name string, gender string, level string",
    required=("user_id",),
    key=("user_id",),
    sort_by=("first_name", "last_name"),
    replicated=True,
    description="A distinct user attribute tuple.",
)

SONGS = TableSpec(
    name="songs",
    ddl="song_id string, title string, artist_id string, year int, duration decimal(18,0)",
    required=("song_id", "title", "artist_id"),
    key=("song_id",),
    bucket_by="song_id",
    sort_by=("artist_id",),
    description="A staged song record.",
)

ARTISTS = TableSpec(
    name="artists",
    ddl=(
        "artist_id string, name string, location string, latitude decimal(18,0), "
        "longitude decimal(18,0)"
    ),
    required=("artist_id", "name"),
    key=("artist_id",),
    sort_by=("name", "location"),
    replicated=True,
    description="A distinct artist attribute tuple.",
)

TIME = TableSpec(
    name="time",
    ddl=(
        "start_time timestamp_ntz, hour int, day int, week string, month int, year int, "
        "weekday string"
    ),
    required=("start_time",),
    key=("start_time",),
    bucket_by="start_time",
    description="A distinct event timestamp with its calendar parts.",
)

QUARANTINE = TableSpec(
    name="quarantine",
    ddl="source string, file_path string, line_no int, raw string, reason string",
    description="Records that could not be loaded, with where they came from and why.",
)

EVENT_LINES = TableSpec(
    name="event_lines",
    ddl="file_path string, line_no int, line string",
    description="A line of a raw event log file.",
)

USER_PROFILES = TableSpec(
    name="user_profiles",
    ddl=(
        "user_id int, first_name string, last_name string, gender string, level string, "
        "location string, last_seen timestamp_ntz"
    ),
    required=("user_id",),
    key=("user_id",),
    description="A user's newest attributes.",
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
SPECS = {spec.name: spec for spec in ALL_TABLES + (QUARANTINE, EVENT_LINES, USER_PROFILES)}

# Manifest length: one path per staging_events column.
MANIFEST_LENGTH = len(STAGING_EVENTS.columns)


def spec(name: str) -> TableSpec:
    return SPECS[name]


@dataclass
class StepResult:
    """Outcome of one load or insert step."""

    table_name: str
    rows: int = 0
    status: str = "ok"
    error: str | None = field(default=None, repr=False)
