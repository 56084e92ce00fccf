"""Availability reports over observations (one row per station and snapshot).

Sequencing per station (previous row, running counts) goes through
``operators.sequence``, which windows per station and day so that a hub
station never lands in a single task. Per-station statistics are plain
aggregates with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.operators.observations import bikes, collapse_observations
from dockline.operators.scd2 import scd2_rebuild
from dockline.operators.sequence import day_bucket, with_neighbour, with_running_sum
from dockline.plans.common import base_from, base_of, dimension_of, observations_of, publish, stations_of
from dockline.plans.sql_common import BASE_CTE, DIM_CTE, OBS_CTE, with_ctes

KEY = "bike_point_id"
TS = "extract_timestamp"

_BIKES_SQL = "(nb_standard_bikes + nb_e_bikes)"


def _minutes(start, end):
    return F.timestamp_diff("MINUTE", start, end)


def _hours(start, end):
    return F.timestamp_diff("HOUR", start, end)


def _ratio(num, den):
    return F.when(den != 0, num.cast("double") / den)


# -- per-station profiles -------------------------------------------------

def station_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean bikes and fill of each station by hour of day."""
    obs = observations_of(spark, folder).withColumn("bikes", bikes())
    fill = F.when((F.col("nb_docks") > 0) & F.col("bikes").isNotNull(),
                  F.col("bikes") / F.col("nb_docks"))
    return (obs.where(F.col("bikes").isNotNull())
            .groupBy(KEY, F.hour(TS).alias("hour"))
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.avg("bikes").alias("avg_bikes"),
                 F.avg(fill).alias("avg_fill")))


STATION_HOURLY_PROFILE_SQL = with_ctes(OBS_CTE, f"""
SELECT bike_point_id, CAST(hour(extract_timestamp) AS INTEGER) AS hour,
       count(*) AS observations, avg({_BIKES_SQL}) AS avg_bikes,
       avg(CASE WHEN nb_docks > 0 THEN {_BIKES_SQL} / nb_docks END) AS avg_fill
FROM obs WHERE {_BIKES_SQL} IS NOT NULL
GROUP BY 1, 2""")


def station_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily min, max and mean bikes and least empty docks per station."""
    obs = observations_of(spark, folder).withColumn("bikes", bikes())
    return (obs.groupBy(KEY, F.to_date(TS).alias("day"))
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.min("bikes").alias("min_bikes"),
                 F.max("bikes").alias("max_bikes"),
                 F.avg("bikes").alias("avg_bikes"),
                 F.min("nb_empty_docks").alias("min_empty_docks")))


STATION_DAILY_SUMMARY_SQL = with_ctes(OBS_CTE, f"""
SELECT bike_point_id, CAST(extract_timestamp AS DATE) AS day, count(*) AS observations,
       min({_BIKES_SQL}) AS min_bikes, max({_BIKES_SQL}) AS max_bikes,
       avg({_BIKES_SQL}) AS avg_bikes, min(nb_empty_docks) AS min_empty_docks
FROM obs GROUP BY 1, 2""")


def empty_full_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each station had no bike to take or no dock to return to."""
    obs = observations_of(spark, folder).withColumn("bikes", bikes())
    agg = obs.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count(F.when(F.col("bikes") == 0, 1)).alias("empty"),
        F.count(F.when(F.col("nb_empty_docks") == 0, 1)).alias("full"))
    return agg.withColumn("empty_share", F.col("empty") / F.col("observations"))


EMPTY_FULL_COUNTS_SQL = with_ctes(OBS_CTE, f"""
SELECT bike_point_id, count(*) AS observations,
       count(*) FILTER (WHERE {_BIKES_SQL} = 0) AS empty,
       count(*) FILTER (WHERE nb_empty_docks = 0) AS full,
       count(*) FILTER (WHERE {_BIKES_SQL} = 0) / count(*) AS empty_share
FROM obs GROUP BY 1""")


def station_uptime(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each station's snapshots in which it was in service."""
    obs = observations_of(spark, folder)
    agg = obs.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count(F.when(F.col("installed") & ~F.col("locked"), 1)).alias("in_service"),
        F.count(F.when(F.col("installed").isNull() | F.col("locked").isNull(), 1))
        .alias("unknown"))
    return agg.withColumn("uptime", _ratio(
        F.col("in_service"), F.col("observations") - F.col("unknown")))


STATION_UPTIME_SQL = with_ctes(OBS_CTE, """
SELECT bike_point_id, count(*) AS observations,
       count(*) FILTER (WHERE installed AND NOT locked) AS in_service,
       count(*) FILTER (WHERE installed IS NULL OR locked IS NULL) AS unknown,
       CASE WHEN count(*) - count(*) FILTER (WHERE installed IS NULL OR locked IS NULL) <> 0
            THEN count(*) FILTER (WHERE installed AND NOT locked)
                 / (count(*) - count(*) FILTER (WHERE installed IS NULL OR locked IS NULL)) END
         AS uptime
FROM obs GROUP BY 1""")


def ebike_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Network-wide share of e-bikes among available bikes, per day."""
    obs = observations_of(spark, folder).where(
        F.col("nb_e_bikes").isNotNull() & F.col("nb_standard_bikes").isNotNull())
    agg = obs.groupBy(F.to_date(TS).alias("day")).agg(
        F.sum("nb_e_bikes").alias("e_bikes"), F.sum(bikes()).alias("bikes"))
    return agg.withColumn("share", _ratio(F.col("e_bikes"), F.col("bikes")))


EBIKE_SHARE_DAILY_SQL = with_ctes(OBS_CTE, f"""
SELECT CAST(extract_timestamp AS DATE) AS day, sum(nb_e_bikes) AS e_bikes,
       sum({_BIKES_SQL}) AS bikes,
       CASE WHEN sum({_BIKES_SQL}) <> 0 THEN sum(nb_e_bikes) / sum({_BIKES_SQL}) END AS share
FROM obs WHERE nb_e_bikes IS NOT NULL AND nb_standard_bikes IS NOT NULL GROUP BY 1""")


def dock_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Observations where bikes plus empty docks exceed or miss capacity."""
    obs = observations_of(spark, folder)
    cols = ["nb_docks", "nb_standard_bikes", "nb_e_bikes", "nb_empty_docks"]
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    used = F.col("nb_standard_bikes") + F.col("nb_e_bikes") + F.col("nb_empty_docks")
    return (obs.where(cond).withColumn("_excess", used - F.col("nb_docks"))
            .groupBy(KEY).agg(
                F.count(F.lit(1)).alias("checked"),
                F.count(F.when(F.col("_excess") > 0, 1)).alias("over"),
                F.count(F.when(F.col("_excess") < 0, 1)).alias("under"),
                F.max("_excess").alias("max_excess")))


DOCK_BALANCE_CHECK_SQL = with_ctes(OBS_CTE, """
SELECT bike_point_id, count(*) AS checked,
       count(*) FILTER (WHERE nb_standard_bikes + nb_e_bikes + nb_empty_docks > nb_docks) AS over,
       count(*) FILTER (WHERE nb_standard_bikes + nb_e_bikes + nb_empty_docks < nb_docks) AS under,
       max(nb_standard_bikes + nb_e_bikes + nb_empty_docks - nb_docks) AS max_excess
FROM obs
WHERE nb_docks IS NOT NULL AND nb_standard_bikes IS NOT NULL
  AND nb_e_bikes IS NOT NULL AND nb_empty_docks IS NOT NULL
GROUP BY 1""")


def weekday_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Network-wide mean fill by day of week (1 = Monday) and hour."""
    obs = observations_of(spark, folder).where(
        (F.col("nb_docks") > 0) & bikes().isNotNull())
    return (obs.groupBy((F.weekday(TS) + 1).alias("weekday"),
                        F.hour(TS).alias("hour"))
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.avg(bikes() / F.col("nb_docks")).alias("avg_fill")))


WEEKDAY_HOUR_HEATMAP_SQL = with_ctes(OBS_CTE, f"""
SELECT CAST(isodow(extract_timestamp) AS INTEGER) AS weekday,
       CAST(hour(extract_timestamp) AS INTEGER) AS hour,
       count(*) AS observations, avg({_BIKES_SQL} / nb_docks) AS avg_fill
FROM obs WHERE nb_docks > 0 AND {_BIKES_SQL} IS NOT NULL GROUP BY 1, 2""")


def bike_count_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Observations more than three standard deviations from the station mean.

    Station statistics are an aggregate joined back on the station key;
    adaptive execution splits the join's hot partitions.
    """
    obs = observations_of(spark, folder).withColumn("bikes", bikes()).where(
        F.col("bikes").isNotNull()).select(KEY, TS, "bikes")
    stats = obs.groupBy(KEY).agg(F.avg("bikes").alias("mean"),
                                 F.stddev_pop("bikes").alias("_sd"))
    j = obs.join(stats, on=KEY).where(
        (F.col("_sd") > 0) & (F.abs(F.col("bikes") - F.col("mean")) > 3 * F.col("_sd")))
    return j.select(KEY, TS, "bikes", "mean",
                    ((F.col("bikes") - F.col("mean")) / F.col("_sd")).alias("z"))


BIKE_COUNT_ANOMALIES_SQL = with_ctes(OBS_CTE + f""",
b AS (SELECT bike_point_id, extract_timestamp, {_BIKES_SQL} AS bikes FROM obs
      WHERE {_BIKES_SQL} IS NOT NULL),
s AS (SELECT bike_point_id, avg(bikes) AS mean, stddev_pop(bikes) AS sd FROM b GROUP BY 1)""", """
SELECT b.bike_point_id, b.extract_timestamp, b.bikes, s.mean, (b.bikes - s.mean) / s.sd AS z
FROM b JOIN s USING (bike_point_id)
WHERE s.sd > 0 AND abs(b.bikes - s.mean) > 3 * s.sd""")


def utilization_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of bikes per station.

    Values are first counted per (station, value), so the per-station step
    runs over distinct values only, however many observations a station has.
    """
    obs = observations_of(spark, folder).withColumn("bikes", bikes()).where(
        F.col("bikes").isNotNull())
    counts = obs.groupBy(KEY, "bikes").agg(F.count(F.lit(1)).alias("_c"))
    from pyspark.sql import Window
    w = Window.partitionBy(KEY).orderBy("bikes").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    wall = Window.partitionBy(KEY)
    cum = counts.withColumn("_cum", F.sum("_c").over(w)).withColumn(
        "n", F.sum("_c").over(wall))
    rank50 = F.ceil(F.col("n") * F.lit(0.5))
    rank90 = F.ceil(F.col("n") * F.lit(0.9))
    return cum.groupBy(KEY).agg(
        F.first("n").alias("n"),
        F.min(F.when(F.col("_cum") >= rank50, F.col("bikes"))).alias("p50"),
        F.min(F.when(F.col("_cum") >= rank90, F.col("bikes"))).alias("p90"))


UTILIZATION_PERCENTILES_SQL = with_ctes(OBS_CTE + f""",
b AS (SELECT bike_point_id, {_BIKES_SQL} AS bikes,
             row_number() OVER (PARTITION BY bike_point_id ORDER BY {_BIKES_SQL}) AS r,
             count(*) OVER (PARTITION BY bike_point_id) AS n
      FROM obs WHERE {_BIKES_SQL} IS NOT NULL)""", """
SELECT bike_point_id, n,
       max(bikes) FILTER (WHERE r = CAST(ceil(n * 0.5) AS BIGINT)) AS p50,
       max(bikes) FILTER (WHERE r = CAST(ceil(n * 0.9) AS BIGINT)) AS p90
FROM b GROUP BY bike_point_id, n""")


# -- sequences ------------------------------------------------------------

def bike_count_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Change in bikes between consecutive snapshots of each station."""
    obs = observations_of(spark, folder).withColumn("bikes", bikes()).select(
        KEY, TS, "bikes")
    seq = with_neighbour(obs, KEY, [TS], [TS, "bikes"], bucket=day_bucket(F.col(TS)))
    return seq.where(F.col("prev_exists")).select(
        KEY, TS, F.col(f"prev_{TS}").alias("previous_timestamp"), "bikes",
        (F.col("bikes") - F.col("prev_bikes")).alias("delta"),
        _minutes(F.col(f"prev_{TS}"), F.col(TS)).alias("minutes"))


_DELTAS_CTE = OBS_CTE + f""",
deltas AS (
  SELECT * FROM (
    SELECT bike_point_id, extract_timestamp,
           lag(extract_timestamp) OVER w AS previous_timestamp,
           {_BIKES_SQL} AS bikes,
           {_BIKES_SQL} - lag({_BIKES_SQL}) OVER w AS delta,
           (epoch_us(extract_timestamp) - epoch_us(lag(extract_timestamp) OVER w)) // 60000000 AS minutes
    FROM obs WINDOW w AS (PARTITION BY bike_point_id ORDER BY extract_timestamp))
  WHERE previous_timestamp IS NOT NULL
)"""

BIKE_COUNT_DELTAS_SQL = with_ctes(_DELTAS_CTE, "SELECT * FROM deltas")


def top_busiest_stations(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k stations with the greatest summed absolute change in bikes."""
    deltas = bike_count_deltas(spark, folder).where(F.col("delta").isNotNull())
    turnover = deltas.groupBy(KEY).agg(F.sum(F.abs("delta")).alias("turnover"))
    top = turnover.orderBy(F.col("turnover").desc(), F.col(KEY).asc()).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("turnover").desc(), F.col(KEY).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), KEY, "turnover")


TOP_BUSIEST_STATIONS_SQL = with_ctes(_DELTAS_CTE, """
SELECT CAST(row_number() OVER (ORDER BY turnover DESC, bike_point_id) AS INTEGER) AS rank,
       bike_point_id, turnover
FROM (SELECT bike_point_id, sum(abs(delta)) AS turnover FROM deltas
      WHERE delta IS NOT NULL GROUP BY 1)
ORDER BY turnover DESC, bike_point_id LIMIT 20""")


def longest_empty_streak(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run of consecutive empty snapshots per station (earliest on ties)."""
    obs = observations_of(spark, folder).withColumn(
        "_empty", F.coalesce(bikes() == 0, F.lit(False))).select(KEY, TS, "_empty")
    runs = with_running_sum(obs, KEY, [TS], F.when(~F.col("_empty"), 1).otherwise(0),
                            bucket=day_bucket(F.col(TS)), name="_run")
    streaks = (runs.where(F.col("_empty")).groupBy(KEY, "_run")
               .agg(F.count(F.lit(1)).alias("len"),
                    F.min(TS).alias("start"), F.max(TS).alias("end")))
    best = streaks.groupBy(KEY).agg(F.min_by(
        F.struct("len", "start", "end"),
        F.struct((F.lit(0) - F.col("len")).alias("neg"), F.col("start"))).alias("_b"))
    return best.select(KEY, F.col("_b.len").alias("streak_length"),
                       F.col("_b.start").alias("streak_start"),
                       F.col("_b.end").alias("streak_end"))


LONGEST_EMPTY_STREAK_SQL = with_ctes(OBS_CTE + f""",
r AS (SELECT bike_point_id, extract_timestamp,
             coalesce({_BIKES_SQL} = 0, false) AS e,
             sum(CASE WHEN coalesce({_BIKES_SQL} = 0, false) THEN 0 ELSE 1 END)
               OVER (PARTITION BY bike_point_id ORDER BY extract_timestamp) AS g
      FROM obs),
s AS (SELECT bike_point_id, g, count(*) AS len, min(extract_timestamp) AS st,
             max(extract_timestamp) AS en FROM r WHERE e GROUP BY 1, 2)""", """
SELECT bike_point_id, len AS streak_length, st AS streak_start, en AS streak_end
FROM (SELECT *, row_number() OVER (PARTITION BY bike_point_id ORDER BY len DESC, st) AS k FROM s)
WHERE k = 1""")


def lock_flap_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Switches between locked and unlocked per station, and the locked share."""
    obs = observations_of(spark, folder).where(F.col("locked").isNotNull()).select(
        KEY, "ord", TS, "locked")
    seq = with_neighbour(obs, KEY, ["ord", TS], ["locked"], bucket=day_bucket(F.col("ord")))
    return seq.groupBy(KEY).agg(
        F.count(F.when(F.col("prev_exists") & (F.col("locked") != F.col("prev_locked")), 1))
        .alias("switches"),
        (F.count(F.when(F.col("locked"), 1)) / F.count(F.lit(1))).alias("locked_share"))


LOCK_FLAP_COUNTS_SQL = with_ctes(OBS_CTE, """
SELECT bike_point_id,
       count(*) FILTER (WHERE p IS NOT NULL AND locked <> p) AS switches,
       count(*) FILTER (WHERE locked) / count(*) AS locked_share
FROM (SELECT bike_point_id, locked,
             lag(locked) OVER (PARTITION BY bike_point_id ORDER BY ord, extract_timestamp) AS p
      FROM obs WHERE locked IS NOT NULL)
GROUP BY 1""")


def untracked_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Renames and moves between consecutive observations of a station."""
    obs = observations_of(spark, folder).select(KEY, "ord", TS, "common_name", "lat", "lon")
    seq = with_neighbour(obs, KEY, ["ord", TS], ["common_name", "lat", "lon"],
                         bucket=day_bucket(F.col("ord")))
    changed = (~F.col("common_name").eqNullSafe(F.col("prev_common_name"))
               | ~F.col("lat").eqNullSafe(F.col("prev_lat"))
               | ~F.col("lon").eqNullSafe(F.col("prev_lon")))
    return seq.where(F.col("prev_exists") & changed).select(
        KEY, F.col("ord").alias("changed_at"),
        F.col("prev_common_name").alias("old_name"), F.col("common_name").alias("new_name"),
        F.col("prev_lat").alias("old_lat"), F.col("lat").alias("new_lat"),
        F.col("prev_lon").alias("old_lon"), F.col("lon").alias("new_lon"))


UNTRACKED_CHANGE_LOG_SQL = with_ctes(OBS_CTE, """
SELECT bike_point_id, ord AS changed_at, pn AS old_name, common_name AS new_name,
       pa AS old_lat, lat AS new_lat, po AS old_lon, lon AS new_lon
FROM (SELECT *, lag(common_name) OVER w AS pn, lag(lat) OVER w AS pa, lag(lon) OVER w AS po,
             row_number() OVER w AS rn
      FROM obs WINDOW w AS (PARTITION BY bike_point_id ORDER BY ord, extract_timestamp))
WHERE rn > 1 AND (common_name IS DISTINCT FROM pn OR lat IS DISTINCT FROM pa
                  OR lon IS DISTINCT FROM po)""")


def removal_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stations marked removed: when first, the date, and whether they came back."""
    obs = observations_of(spark, folder)
    order = F.struct("ord", TS)
    agg = obs.groupBy(KEY).agg(
        F.min_by(F.when(F.col("removal_date").isNotNull(),
                        F.struct(F.col("ord").alias("o"), F.col(TS).alias("t"),
                                 F.col("removal_date").alias("d"))),
                 F.when(F.col("removal_date").isNotNull(), order)).alias("_first"),
        F.max(F.when(F.col("removal_date").isNull(), order)).alias("_last_null"),
        F.max("ord").alias("last_seen"))
    first = F.struct(F.col("_first.o"), F.col("_first.t"))
    return agg.where(F.col("_first").isNotNull()).select(
        KEY, F.col("_first.o").alias("first_removed_at"),
        F.col("_first.d").alias("removal_date"),
        F.coalesce(F.col("_last_null") > first, F.lit(False)).alias("reinstated"),
        "last_seen")


REMOVAL_REPORT_SQL = with_ctes(OBS_CTE + """,
f AS (SELECT * FROM (SELECT bike_point_id, ord, extract_timestamp, removal_date,
        row_number() OVER (PARTITION BY bike_point_id ORDER BY ord, extract_timestamp) AS k
      FROM obs WHERE removal_date IS NOT NULL) WHERE k = 1)""", """
SELECT f.bike_point_id, f.ord AS first_removed_at, f.removal_date,
       EXISTS (SELECT 1 FROM obs o WHERE o.bike_point_id = f.bike_point_id
               AND o.removal_date IS NULL
               AND (o.ord > f.ord OR (o.ord = f.ord AND o.extract_timestamp > f.extract_timestamp)))
         AS reinstated,
       (SELECT max(ord) FROM obs o WHERE o.bike_point_id = f.bike_point_id) AS last_seen
FROM f""")


def capacity_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every dock-count change between consecutive versions of a station."""
    dim = dimension_of(spark, folder).withColumn(
        "_to", F.coalesce(F.col("valid_to"), F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")))
    seq = with_neighbour(dim.select(KEY, "valid_from", "_to", "nb_docks"), KEY,
                         ["valid_from", "_to"], ["nb_docks"],
                         bucket=day_bucket(F.col("valid_from")))
    return seq.where(F.col("prev_exists")
                     & ~F.col("nb_docks").eqNullSafe(F.col("prev_nb_docks"))).select(
        KEY, F.col("valid_from").alias("changed_at"),
        F.col("prev_nb_docks").alias("old_docks"), F.col("nb_docks").alias("new_docks"))


CAPACITY_CHANGE_LOG_SQL = with_ctes(DIM_CTE, """
SELECT bike_point_id, valid_from AS changed_at, p AS old_docks, nb_docks AS new_docks
FROM (SELECT *, lag(nb_docks) OVER w AS p, row_number() OVER w AS rn
      FROM dim WINDOW w AS (PARTITION BY bike_point_id ORDER BY valid_from, valid_to NULLS LAST))
WHERE rn > 1 AND nb_docks IS DISTINCT FROM p""")


def snapshot_gap_report(spark: SparkSession, folder: str, hours: int = 3) -> DataFrame:
    """Consecutive snapshots of a station more than ``hours`` apart."""
    snaps = base_of(spark, folder).where(F.col(KEY).isNotNull()).select(KEY, TS).distinct()
    seq = with_neighbour(snaps, KEY, [TS], [TS], bucket=day_bucket(F.col(TS)),
                         direction="next")
    nxt = F.col(f"next_{TS}")
    return seq.where(F.col("next_exists")
                     & (nxt > F.col(TS) + F.expr(f"INTERVAL {hours} HOURS"))).select(
        KEY, F.col(TS).alias("gap_start"), nxt.alias("gap_end"),
        _hours(F.col(TS), nxt).alias("gap_hours"))


SNAPSHOT_GAP_REPORT_SQL = with_ctes(OBS_CTE, """
SELECT bike_point_id, extract_timestamp AS gap_start, n AS gap_end,
       (epoch_us(n) - epoch_us(extract_timestamp)) // 3600000000 AS gap_hours
FROM (SELECT bike_point_id, extract_timestamp,
             lead(extract_timestamp) OVER (PARTITION BY bike_point_id ORDER BY extract_timestamp) AS n
      FROM obs)
WHERE n > extract_timestamp + INTERVAL 3 HOUR""")


def hourly_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """A regular hourly series per station, carrying the last observation forward.

    Each hour's row takes the station's latest observation before the end
    of that hour. Only one observation per station and hour can be the
    carried one, so those are kept, and each expands into the hours until
    the station's next observed hour (or the feed's last hour).
    """
    obs = observations_of(spark, folder)
    end_hour = obs.agg(F.date_trunc("hour", F.max(TS))).scalar()
    hourly = (obs.withColumn("hour", F.date_trunc("hour", TS).cast("timestamp_ntz"))
              .groupBy(KEY, "hour")
              .agg(F.max_by(F.struct(F.col(TS).alias("observed_at"),
                                     F.col("nb_standard_bikes").alias("standard_bikes"),
                                     F.col("nb_e_bikes").alias("e_bikes"),
                                     F.col("nb_empty_docks").alias("empty_docks")),
                            F.col(TS)).alias("_o")))
    seq = with_neighbour(hourly, KEY, ["hour"], ["hour"], bucket=day_bucket(F.col("hour")),
                         direction="next")
    last = F.coalesce(F.col("next_hour") - F.expr("INTERVAL 1 HOUR"),
                      end_hour.cast("timestamp_ntz"))
    filled = seq.where(F.col("hour") <= last).select(
        KEY, F.explode(F.sequence(F.col("hour"), last, F.expr("INTERVAL 1 HOUR"))).alias("h"),
        "_o")
    return filled.select(
        KEY, F.col("h").alias("hour"), "_o.observed_at", "_o.standard_bikes",
        "_o.e_bikes", "_o.empty_docks",
        (F.col("_o.observed_at") < F.col("h")).alias("filled"))


HOURLY_GAP_FILL_SQL = with_ctes(OBS_CTE + """,
hrs AS (
  SELECT bike_point_id, unnest(generate_series(date_trunc('hour', min(extract_timestamp)),
         (SELECT date_trunc('hour', max(extract_timestamp)) FROM obs), INTERVAL 1 HOUR)) AS h
  FROM obs GROUP BY bike_point_id
)""", """
SELECT h.bike_point_id, h.h AS hour, o.extract_timestamp AS observed_at,
       o.nb_standard_bikes AS standard_bikes, o.nb_e_bikes AS e_bikes,
       o.nb_empty_docks AS empty_docks, o.extract_timestamp < h.h AS filled
FROM hrs h ASOF JOIN obs o
  ON h.bike_point_id = o.bike_point_id AND h.h + INTERVAL 1 HOUR > o.extract_timestamp""")


# -- network-level --------------------------------------------------------

def new_stations_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Stations reported for the first time, per day, with their ids."""
    first = (base_of(spark, folder).where(F.col(KEY).isNotNull())
             .groupBy(KEY).agg(F.min(TS).alias("_first")))
    return first.groupBy(F.to_date("_first").alias("day")).agg(
        F.count(F.lit(1)).alias("new_stations"),
        F.array_sort(F.collect_list(KEY)).alias("names"))


NEW_STATIONS_PER_DAY_SQL = with_ctes(BASE_CTE, """
SELECT CAST(f AS DATE) AS day, count(*) AS new_stations, list_sort(list(bike_point_id)) AS names
FROM (SELECT bike_point_id, min(extract_timestamp) AS f FROM base
      WHERE bike_point_id IS NOT NULL GROUP BY 1)
GROUP BY 1""")


def latest_full_snapshot(raw_docs: DataFrame):
    """Scalar column: the newest snapshot time of a file listing more than
    one distinct station."""
    per_file = (raw_docs.groupBy("filename")
                .agg(F.countDistinct(KEY).alias("_n"), F.max(TS).alias("_t")))
    return per_file.where(F.col("_n") > 1).agg(F.max("_t")).scalar()


def vanished_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Open stations that the latest full snapshot no longer lists."""
    docs = stations_of(spark, folder)
    latest = latest_full_snapshot(docs)
    base = publish(spark, base_from(docs).where(F.col(KEY).isNotNull()), "base")
    seen = base.groupBy(KEY).agg(F.max(TS).alias("last_seen"))
    listed = base.where(F.col(TS) == latest).select(KEY).distinct()
    dim = scd2_rebuild(collapse_observations(base))
    open_ids = dim.where(F.col("valid_to").isNull()).select(KEY).distinct()
    v = seen.join(open_ids, on=KEY).join(listed, on=KEY, how="left_anti")
    return v.select(KEY, "last_seen", _hours(F.col("last_seen"), latest).alias("hours_missing"))


VANISHED_STATIONS_SQL = with_ctes(DIM_CTE + """,
lf AS (SELECT max(t) AS t FROM (
        SELECT filename, max(extract_timestamp) AS t, count(DISTINCT bike_point_id) AS n
        FROM docs GROUP BY filename) WHERE n > 1)""", """
SELECT bike_point_id, max(extract_timestamp) AS last_seen,
       CAST(trunc((epoch_us((SELECT t FROM lf)) - epoch_us(max(extract_timestamp))) / 3600000000.0)
            AS BIGINT) AS hours_missing
FROM base
WHERE bike_point_id IN (SELECT bike_point_id FROM dim WHERE valid_to IS NULL)
GROUP BY bike_point_id
HAVING count(*) FILTER (WHERE extract_timestamp = (SELECT t FROM lf)) = 0""")


def station_rebalancing_needs(spark: SparkSession, folder: str,
                              target_fill: float = 0.5) -> DataFrame:
    """Bikes to deliver (positive) or collect (negative) per station and hour
    of day to bring its typical availability to ``target_fill`` of capacity.

    Typical availability is the mean bike count of the station's observations
    in that hour of day; capacity is the mean dock count there. Only hours
    with known bikes and a positive capacity count.
    """
    obs = observations_of(spark, folder).withColumn("bikes", bikes()).where(
        F.col("bikes").isNotNull() & (F.col("nb_docks") > 0))
    per = obs.groupBy(KEY, F.hour(TS).alias("hour")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("bikes").alias("avg_bikes"),
        F.avg("nb_docks").alias("avg_docks"))
    target = F.col("avg_docks") * F.lit(target_fill)
    return per.select(KEY, "hour", "observations", "avg_bikes", "avg_docks",
                      F.round(target - F.col("avg_bikes")).cast("bigint").alias("bikes_to_move"))


STATION_REBALANCING_NEEDS_SQL = with_ctes(OBS_CTE, f"""
SELECT bike_point_id, CAST(hour(extract_timestamp) AS INTEGER) AS hour, count(*) AS observations,
       avg({_BIKES_SQL}) AS avg_bikes, avg(nb_docks) AS avg_docks,
       CAST(round(avg(nb_docks) * 0.5 - avg({_BIKES_SQL})) AS BIGINT) AS bikes_to_move
FROM obs WHERE {_BIKES_SQL} IS NOT NULL AND nb_docks > 0
GROUP BY 1, 2""")
