"""The load manifest: an ordered list of bracket JSON paths, one per staging column.

Position i of the manifest fills column i of ``staging_events``; loading is
positional, so a path may name a key different from its column.  The manifest
is configuration of fixed size, so it is checked and read before any data is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playstar.functions.json import BRACKET_PATH_SQL, is_json_object, parse_fields
from playstar.schemas import MANIFEST_LENGTH, STAGING_EVENTS


class ManifestError(ValueError):
    """The manifest does not have one valid bracket path per staging column."""


def validate_manifest(manifest: DataFrame) -> DataFrame:
    """One row per manifest row with the column it fills, the key it names and whether it is valid."""
    names = F.array(*[F.lit(c) for c in STAGING_EVENTS.columns])
    pos = F.col("position")
    in_range = pos.between(1, MANIFEST_LENGTH)
    key = F.regexp_extract("path", BRACKET_PATH_SQL, 1)
    once = F.count(F.lit(1)).over(Window.partitionBy("position")) == 1
    return manifest.select(
        pos.cast("int").alias("position"),
        F.col("path"),
        F.when(in_range, F.element_at(names, pos.cast("int"))).alias("column_name"),
        F.when(F.col("path").rlike(BRACKET_PATH_SQL), key).alias("key_name"),
        once.alias("_once"),
    ).select(
        "position", "path", "column_name", "key_name",
        (F.col("key_name").isNotNull() & F.col("position").between(1, MANIFEST_LENGTH)
         & F.col("_once")).alias("valid"),
    )


def manifest_keys(manifest: DataFrame) -> list[str]:
    """The JSON key for each staging column, in column order.

    Rejects the manifest (before any data is read) unless it has exactly one
    valid bracket path per staging column.  At most ``MANIFEST_LENGTH + 1``
    rows are ever brought to the driver.
    """
    rows = (validate_manifest(manifest).orderBy("position")
            .limit(MANIFEST_LENGTH + 1).collect())
    if len(rows) != MANIFEST_LENGTH:
        raise ManifestError(f"manifest must have {MANIFEST_LENGTH} paths, found {len(rows)}"
                            + (" or more" if len(rows) > MANIFEST_LENGTH else ""))
    bad = [r.path for r in rows if not r.valid]
    if bad:
        raise ManifestError(f"invalid manifest paths: {bad}")
    return [r.key_name for r in rows]


def read_manifest_file(spark: SparkSession, uri: str) -> DataFrame:
    """``position, path`` from a ``{"jsonpaths": [...]}`` file; rejects any other content."""
    whole = parse_fields("value", ["jsonpaths"])  # null unless it is exactly one object
    parsed = spark.read.text(uri, wholetext=True).select(
        F.when(is_json_object("value", whole), F.from_json(whole.jsonpaths, "array<string>")).alias("paths")).limit(2).collect()
    if len(parsed) != 1 or parsed[0].paths is None:
        raise ManifestError(f"{uri} is not one JSON object with a list of jsonpaths")
    paths = parsed[0].paths
    keys_from_paths(paths)
    return spark.createDataFrame(list(enumerate(paths, start=1)), "position int, path string")


def keys_from_paths(paths: list[str]) -> list[str]:
    """Keys of an in-memory manifest (the ``{"jsonpaths": [...]}`` form)."""
    from playstar.functions.json import key_of_path

    if len(paths) != MANIFEST_LENGTH:
        raise ManifestError(f"manifest must have {MANIFEST_LENGTH} paths, found {len(paths)}")
    keys = [key_of_path(p) for p in paths]
    if any(k is None for k in keys):
        raise ManifestError(f"invalid manifest paths: {[p for p, k in zip(paths, keys) if k is None]}")
    return keys
