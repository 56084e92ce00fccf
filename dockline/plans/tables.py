"""Jobs that build the feed's tables: base, fact and the station dimension.

Each job reads the folder's tables and returns the table it builds; the
``write_*`` helpers in ``dockline.operators.tables`` persist them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.operators import base as base_ops
from dockline.operators import merge, scd2
from dockline.operators.incremental import high_water_mark as hwm_op
from dockline.operators.incremental import past_mark, skipped_by_mark
from dockline.operators.observations import collapse_observations, null_key_rows
from dockline.plans.common import base_of, dimension_of, observations_of, publish
from dockline.plans.sql_common import (
    APPLIED_CTE,
    BASE_CTE,
    DIM_CTE,
    DOCS_CTE,
    PROPS_CTE,
    with_ctes,
)
from dockline.session import work_dir
from dockline.sources.tables import read_dim_history, read_fact_history, read_raw
from dockline.spec import FACT_COLUMNS, FACT_DDL
from dockline.streaming.refresh import read_or_empty


# -- raw documents --------------------------------------------------------

def project_station(spark: SparkSession, folder: str) -> DataFrame:
    """Id, coordinates, name, property count and snapshot time of each raw row."""
    st = base_ops.project_station(read_raw(spark, folder))
    return st.select(
        "bike_point_id", "lat", "lon", "common_name",
        F.size("properties").alias("n_properties"), "extract_timestamp",
    ).withColumn("n_properties", F.when(F.col("n_properties") >= 0,
                                        F.col("n_properties")))


PROJECT_STATION_SQL = with_ctes(DOCS_CTE, """
SELECT bike_point_id, lat, lon, common_name,
       CAST(json_array_length(bag) AS INTEGER) AS n_properties, extract_timestamp
FROM docs""")


def flatten_properties(spark: SparkSession, folder: str) -> DataFrame:
    """One row per kept property entry of each raw document."""
    st = base_ops.project_station(read_raw(spark, folder))
    return base_ops.flatten_properties(st).select(
        "bike_point_id", "extract_timestamp", "key", "value", "modified")


FLATTEN_PROPERTIES_SQL = with_ctes(PROPS_CTE, """
SELECT bike_point_id, extract_timestamp, key, value, modified FROM props""")


def pivot_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Nine property keys as string columns per station, snapshot and time."""
    st = base_ops.project_station(base_ops.dealt_out(read_raw(spark, folder)))
    props = base_ops.flatten_properties(st)
    return base_ops.pivot_properties(
        props, group=("bike_point_id", "extract_timestamp", "modified"))


PIVOT_PROPERTIES_SQL = with_ctes(PROPS_CTE, """
SELECT bike_point_id, extract_timestamp, modified,
  max(CASE WHEN key = 'Installed' THEN value END) AS installed,
  max(CASE WHEN key = 'Locked' THEN value END) AS locked,
  max(CASE WHEN key = 'InstallDate' THEN value END) AS install_date,
  max(CASE WHEN key = 'RemovalDate' THEN value END) AS removal_date,
  max(CASE WHEN key = 'Temporary' THEN value END) AS temporary,
  max(CASE WHEN key = 'NbEmptyDocks' THEN value END) AS nb_empty_docks,
  max(CASE WHEN key = 'NbDocks' THEN value END) AS nb_docks,
  max(CASE WHEN key = 'NbStandardBikes' THEN value END) AS nb_standard_bikes,
  max(CASE WHEN key = 'NbEBikes' THEN value END) AS nb_e_bikes
FROM props GROUP BY bike_point_id, extract_timestamp, modified""")


# -- base and fact --------------------------------------------------------

def build_base(spark: SparkSession, folder: str) -> DataFrame:
    """The typed base table built from every raw document, written as a table.

    A flag or counter that does not cast fails the job.
    """
    return publish(spark, base_of(spark, folder), "base")


BUILD_BASE_SQL = with_ctes(BASE_CTE, "SELECT * FROM base")


def build_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The availability fact: one row per base row, counts as they are,
    written as a table."""
    return publish(spark, base_ops.build_fact(base_of(spark, folder)), "fact")


BUILD_FACT_SQL = with_ctes(BASE_CTE, """
SELECT bike_point_id, extract_timestamp, nb_empty_docks, nb_e_bikes, nb_standard_bikes
FROM base""")


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Newest snapshot time in the existing fact table, 1900 when empty."""
    return hwm_op(read_fact_history(spark, folder))


HIGH_WATER_MARK_SQL = """
SELECT coalesce(max(extract_timestamp), TIMESTAMP '1900-01-01 00:00:00') AS mark,
       count(*) AS fact_rows
FROM fact_history"""


def append_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The existing fact table plus base snapshots newer than its mark.

    The existing table is copied to a work folder and the new rows are
    appended as their own batch partition (so a replay adds nothing); the
    base rows the mark kept out are counted beside the table.
    """
    base = base_of(spark, folder).persist()
    fact = _append_base(spark, read_fact_history(spark, folder), base)
    base.unpersist()
    return fact


def _append_base(spark: SparkSession, fact: DataFrame, base: DataFrame) -> DataFrame:
    root = work_dir(spark, "fact")
    path = f"{root}/fact"
    for batch_id, rows in ((-1, fact), (0, past_mark(base, fact))):
        (rows.select(*FACT_COLUMNS).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))
    skipped_by_mark(base, fact).write.mode("overwrite").parquet(f"{root}/_metrics")
    return read_or_empty(spark, path, FACT_DDL).select(*FACT_COLUMNS)


APPEND_FACT_SQL = with_ctes(BASE_CTE, """
SELECT bike_point_id, extract_timestamp, nb_empty_docks, nb_e_bikes, nb_standard_bikes
FROM fact_history
UNION ALL
SELECT bike_point_id, extract_timestamp, nb_empty_docks, nb_e_bikes, nb_standard_bikes
FROM base
WHERE extract_timestamp > (SELECT coalesce(max(extract_timestamp),
                                           TIMESTAMP '1900-01-01 00:00:00')
                           FROM fact_history)""")


# -- dimension ------------------------------------------------------------

def build_dim_initial(spark: SparkSession, folder: str) -> DataFrame:
    """One open row per distinct configuration, dated by its first sighting,
    written as the dimension table."""
    return publish(spark, merge.build_dim_initial(base_of(spark, folder)), "dimension")


_CONFIG = ("bike_point_id, lat, lon, common_name, nb_docks, installed, locked, "
           "install_date, removal_date")

BUILD_DIM_INITIAL_SQL = with_ctes(BASE_CTE, f"""
SELECT {_CONFIG}, min(modified) AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
FROM base GROUP BY {_CONFIG}""")


def config_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest modification time of each distinct configuration."""
    return merge.config_first_seen(base_of(spark, folder))


CONFIG_FIRST_SEEN_SQL = with_ctes(BASE_CTE, f"""
SELECT {_CONFIG}, min(modified) AS first_modified FROM base GROUP BY {_CONFIG}""")


def config_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Latest modification time of each distinct configuration."""
    return merge.config_last_seen(base_of(spark, folder))


CONFIG_LAST_SEEN_SQL = with_ctes(BASE_CTE, f"""
SELECT {_CONFIG}, max(modified) AS last_modified FROM base GROUP BY {_CONFIG}""")


def scd2_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 station history from all observations, written as the dimension
    table; base rows left out for a NULL station id are counted beside it."""
    base = base_of(spark, folder).persist()
    dim = scd2.scd2_rebuild(collapse_observations(base))
    out = publish(spark, dim, "dimension", metrics=null_key_rows(base))
    base.unpersist()
    return out


SCD2_REBUILD_SQL = with_ctes(DIM_CTE, "SELECT * FROM dim")


def scd2_apply(spark: SparkSession, folder: str) -> DataFrame:
    """The existing dimension with the feed's observations merged in, written
    as the new dimension table; NULL-id base rows are counted beside it."""
    base = base_of(spark, folder).persist()
    applied = scd2.scd2_apply(read_dim_history(spark, folder), collapse_observations(base))
    out = publish(spark, applied, "dimension", metrics=null_key_rows(base))
    base.unpersist()
    return out


def changed_versions_join(spark: SparkSession, folder: str) -> DataFrame:
    """Feed configurations differing in a tracked column from a dimension row."""
    source = merge.source_versions(base_of(spark, folder))
    return merge.changed_versions_join(read_dim_history(spark, folder), source)


_SRC_CTE = BASE_CTE + f""",
src AS (
  SELECT {_CONFIG}, max(modified) AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
  FROM base GROUP BY {_CONFIG}
)"""

CHANGED_VERSIONS_JOIN_SQL = with_ctes(_SRC_CTE, """
SELECT n.* FROM dim_history d JOIN src n ON d.bike_point_id = n.bike_point_id
WHERE d.locked IS DISTINCT FROM n.locked OR d.nb_docks IS DISTINCT FROM n.nb_docks
   OR d.removal_date IS DISTINCT FROM n.removal_date""")


def merge_insert_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """The existing dimension plus source rows of never-seen stations."""
    source = merge.source_versions(base_of(spark, folder))
    return merge.merge_insert_unmatched(read_dim_history(spark, folder), source)


MERGE_INSERT_UNMATCHED_SQL = with_ctes(_SRC_CTE, f"""
SELECT {_CONFIG}, valid_from, valid_to FROM dim_history
UNION ALL
SELECT n.* FROM src n
WHERE NOT EXISTS (SELECT 1 FROM dim_history d WHERE d.bike_point_id = n.bike_point_id)""")


def merge_update_matched(spark: SparkSession, folder: str) -> DataFrame:
    """Existing dimension rows closed where the feed differs in a tracked column."""
    source = merge.source_versions(base_of(spark, folder))
    return merge.merge_update_matched(read_dim_history(spark, folder), source)


def dim_current(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's open row after the feed is applied."""
    applied = scd2.scd2_apply(read_dim_history(spark, folder),
                              observations_of(spark, folder))
    return scd2.dim_current(applied)


DEFAULT_AS_OF = "2024-02-15 00:00:00"


def dim_as_of(spark: SparkSession, folder: str,
              as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The version of each station valid at ``as_of``."""
    instant = F.lit(as_of).cast("timestamp_ntz")
    return scd2.dim_as_of(dimension_of(spark, folder), instant)


DIM_AS_OF_SQL = with_ctes(DIM_CTE, f"""
SELECT * FROM dim
WHERE valid_from <= TIMESTAMP '{DEFAULT_AS_OF}'
  AND (valid_to IS NULL OR TIMESTAMP '{DEFAULT_AS_OF}' < valid_to)""")


def fact_dim_asof_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact row enriched with the station version valid at its snapshot."""
    base = publish(spark, base_of(spark, folder), "base")
    fact = _append_base(spark, read_fact_history(spark, folder), base)
    return merge.asof_enrich(fact, scd2.scd2_rebuild(collapse_observations(base)))


FACT_DIM_ASOF_JOIN_SQL = with_ctes(DIM_CTE + """,
fact AS (
  SELECT bike_point_id, extract_timestamp, nb_empty_docks, nb_e_bikes, nb_standard_bikes
  FROM fact_history
  UNION ALL
  SELECT bike_point_id, extract_timestamp, nb_empty_docks, nb_e_bikes, nb_standard_bikes
  FROM base
  WHERE extract_timestamp > (SELECT coalesce(max(extract_timestamp),
                                             TIMESTAMP '1900-01-01 00:00:00') FROM fact_history)
)""", """
SELECT f.*, d.common_name, d.nb_docks, d.locked, d.removal_date, d.valid_from AS version_from
FROM fact f LEFT JOIN dim d
  ON f.bike_point_id = d.bike_point_id AND d.valid_from <= f.extract_timestamp
 AND (d.valid_to IS NULL OR f.extract_timestamp < d.valid_to)""")


def dim_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Rows inserted and removed when the feed is applied to the dimension."""
    before = read_dim_history(spark, folder).distinct()
    after = scd2.scd2_apply(read_dim_history(spark, folder),
                            observations_of(spark, folder))
    return merge.change_log(before, after)



SCD2_APPLY_SQL = with_ctes(APPLIED_CTE, "SELECT * FROM applied")

DIM_CURRENT_SQL = with_ctes(APPLIED_CTE + """,
op AS (SELECT DISTINCT bike_point_id, lat, lon, common_name, nb_docks, installed, locked,
              install_date, removal_date, valid_from
       FROM applied WHERE bike_point_id IS NOT NULL AND valid_to IS NULL),
top AS (SELECT o.* FROM op o
        WHERE o.valid_from IS NOT DISTINCT FROM
              (SELECT max(valid_from) FROM op i WHERE i.bike_point_id = o.bike_point_id))""", """
SELECT * FROM top WHERE bike_point_id IN
  (SELECT bike_point_id FROM top GROUP BY bike_point_id HAVING count(*) = 1)""")

DIM_CHANGE_LOG_SQL = with_ctes(APPLIED_CTE, """
SELECT 'inserted' AS event, bike_point_id, valid_from, valid_to
FROM (SELECT * FROM applied EXCEPT SELECT * FROM dd)
UNION ALL
SELECT 'removed' AS event, bike_point_id, valid_from, valid_to
FROM (SELECT * FROM dd EXCEPT SELECT * FROM applied)""")

_DIFFERS = """n.bike_point_id = d.bike_point_id
  AND (d.locked IS DISTINCT FROM n.locked OR d.nb_docks IS DISTINCT FROM n.nb_docks
       OR d.removal_date IS DISTINCT FROM n.removal_date)"""

MERGE_UPDATE_MATCHED_SQL = with_ctes(_SRC_CTE, f"""
SELECT d.bike_point_id, d.lat, d.lon, d.common_name, d.nb_docks, d.installed, d.locked,
       d.install_date, d.removal_date, d.valid_from,
       coalesce((SELECT min(n.valid_from) FROM src n WHERE {_DIFFERS}), d.valid_to) AS valid_to,
       (SELECT count(*) FROM src n WHERE {_DIFFERS}) AS candidates
FROM dim_history d""")
