"""From raw station documents to the typed base table, and on to the fact.

The steps are separate functions so that reports can stop at any of them:

    raw --project_station--> stations --flatten_properties--> properties
        --pivot_properties--> pivoted --cast_base--> base --build_fact--> fact

``build_base`` composes them. Scan, parse, flatten and filter run in one
stage; the pivot is the only shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline import spec
from dockline.functions.parsing import (
    feed_date,
    path_snapshot_time,
    strict_cast,
    zoneless_timestamp,
)

# Grouping columns of the pivot: the station fields, the snapshot and the
# property's own modification time.
PIVOT_GROUP = ("bike_point_id", "lat", "lon", "common_name",
               "extract_timestamp", "modified")


def dealt_out(raw: DataFrame) -> DataFrame:
    """Raw rows in parts of limited size, however large the files and row groups they come from.

    Before the pivot's shuffle a task sorts all properties of the documents it
    holds, which takes memory in proportion to their number.
    """
    return raw.hint("rebalance", "json")


def parse_document(json_text: Column) -> Column:
    """Parse a station document with a fixed schema (no inference)."""
    return F.from_json(json_text, spec.DOCUMENT_SCHEMA)


def property_bag(json_text: Column, doc: Column) -> Column:
    """The property entries of a document, ``doc`` being its parsed form; NULL if it has no array of them.

    An element that is not an object, also a string that holds JSON text, is
    NULL. Since one such element leaves the whole array out of ``doc``, documents
    without entries there are looked up again as a Variant.
    """
    again = F.try_variant_get(F.try_parse_json(json_text), "$.additionalProperties",
                              spec.DOCUMENT_SCHEMA["additionalProperties"].dataType.simpleString())
    return F.coalesce(doc.getField("additionalProperties"), again)


def project_station(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pull id, coordinates, name, property bag and snapshot time from raw.

    ``lat`` and ``lon`` accept numbers and numeric strings; other values are
    NULL. The snapshot time is the last ``yyyy-MM-dd_HH-mm-ss`` label in the
    file's landing-relative name (its own name for feed files, a folder
    name for the snapshot sink's output); a name without one fails the job. ``keep`` names raw columns to carry along.
    """
    doc = parse_document(F.col("json"))
    return raw.select(
        *keep,
        doc.getField("id").alias("bike_point_id"),
        doc.getField("lat").try_cast("double").alias("lat"),
        doc.getField("lon").try_cast("double").alias("lon"),
        doc.getField("commonName").alias("common_name"),
        property_bag(F.col("json"), doc).alias("properties"),
        path_snapshot_time(F.col("filename")).alias("extract_timestamp"),
    )


def flatten_properties(stations: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per property entry, minus entries with a NULL or noise key.

    The flatten is outer, so a document with no entries gives one row of
    NULLs, which the key filter then removes: such documents never reach
    base. A document holding only unknown keys keeps its rows.
    """
    entry = F.explode_outer("properties").alias("entry")
    exploded = stations.select(
        *keep, "bike_point_id", "lat", "lon", "common_name",
        "extract_timestamp", entry)
    e = F.col("entry")
    return exploded.select(
        *keep, "bike_point_id", "lat", "lon", "common_name",
        "extract_timestamp",
        e.getField("key").alias("key"),
        e.getField("value").alias("value"),
        zoneless_timestamp(e.getField("modified")).alias("modified"),
    ).where(F.col("key").isNotNull()
            & ~F.col("key").isin(*spec.EXCLUDED_KEYS))


def pivot_properties(properties: DataFrame, group: tuple[str, ...] = PIVOT_GROUP,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """Turn the listed keys into string columns, keeping the greatest string.

    Groups compare NULLs as equal. String order decides between repeated
    keys ("9" beats "10"), as in the feed's original load. Unknown keys add
    no column, but a group holding only them still yields a row of NULLs. Each
    column in ``carry`` comes along with its least value in the group.
    """
    aggs = [F.max(F.when(F.col("key") == k, F.col("value"))).alias(name)
            for k, name, _ in spec.PIVOT_KEYS]
    return properties.groupBy(*group).agg(*aggs, *(F.min(c).alias(c) for c in carry))


def cast_base(pivoted: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type the pivoted strings: flags, counters and dates.

    A flag or counter that does not cast fails the job; dates that do not
    parse are NULL. ``keep`` names extra columns to carry in front.
    """
    typed = []
    for _, name, kind in spec.PIVOT_KEYS:
        c = F.col(name)
        if kind == "date":
            typed.append(feed_date(c).alias(name))
        else:
            typed.append(strict_cast(c, kind, name).alias(name))
    return pivoted.select(
        *keep, "bike_point_id", "lat", "lon", "common_name",
        "extract_timestamp", "modified", *typed)


def build_base(raw: DataFrame, batch_column: str | None = None) -> DataFrame:
    """Raw documents to the typed base table.

    With ``batch_column`` (for example ``landed_at``) the pivot also groups
    by that column, so each load is pivoted on its own, as an incremental
    refresh does; the column is kept in front of the base columns.
    """
    keep = (batch_column,) if batch_column else ()
    stations = project_station(raw, keep=keep)
    props = flatten_properties(stations, keep=keep)
    pivoted = pivot_properties(props, group=keep + PIVOT_GROUP)
    return cast_base(pivoted, keep=keep)


def build_fact(base: DataFrame) -> DataFrame:
    """Project base rows into the fact table, keeping every row."""
    return base.select(*spec.FACT_COLUMNS)
