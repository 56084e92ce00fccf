"""Data-health reports: parsing checks, duplicates, drift and dimension repair.

Counts over a file or a key are split into two aggregations (first by the
finer key, then by the report key), so a file or station holding a large
share of the rows is combined map-side rather than in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline import spec
from dockline.functions.parsing import feed_date, label_of, snapshot_time
from dockline.operators.base import parse_document, project_station, property_bag
from dockline.operators.base import build_fact
from dockline.operators.sequence import day_bucket, with_neighbour, with_running_sum
from dockline.plans.common import base_of, publish
from dockline.plans.sql_common import BASE_CTE, DOCS_CTE, feed_date_sql, with_ctes
from dockline.plans.tables import append_fact
from dockline.sources.tables import read_dim_history, read_fact_history, read_raw, staged

KEY = "bike_point_id"
TS = "extract_timestamp"


def _entries(raw: DataFrame, keep=("filename",)) -> DataFrame:
    """Every property entry of every raw row, repeats counted."""
    doc = parse_document(F.col("json"))
    return raw.select(
        *keep, doc.getField("id").alias(KEY),
        F.explode(property_bag(F.col("json"), doc)).alias("e"),
    ).select(*keep, KEY, F.col("e.key").alias("key"), F.col("e.value").alias("value"),
             F.col("e.modified").alias("modified"))


def parse_feed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct install and removal date string and how it parses."""
    e = _entries(read_raw(spark, folder), keep=())
    vals = e.where(F.col("key").isin("InstallDate", "RemovalDate")
                   & F.col("value").isNotNull()).select(
        "key", F.col("value").alias("raw_value")).distinct()
    return vals.withColumn("parsed", feed_date(F.col("raw_value")))


_ENTRIES_CTE = DOCS_CTE + """,
ents AS (
  SELECT d.filename, d.bike_point_id, d.extract_timestamp,
         json_extract_string(e, '$.key') AS key, json_extract_string(e, '$.value') AS value
  FROM (SELECT *, unnest(json_extract(bag, '$[*]')) AS e FROM docs WHERE bag IS NOT NULL) d
)"""

PARSE_FEED_DATES_SQL = with_ctes(_ENTRIES_CTE, f"""
SELECT key, raw_value, {feed_date_sql('raw_value')} AS parsed
FROM (SELECT DISTINCT key, value AS raw_value FROM ents
      WHERE key IN ('InstallDate', 'RemovalDate') AND value IS NOT NULL)""")


def parse_snapshot_label(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot label and time of each raw file name; a bad name fails."""
    raw = read_raw(spark, folder)
    per = raw.groupBy("filename").agg(F.count(F.lit(1)).alias("rows"))
    return per.select("filename", label_of(F.col("filename")).alias("label"),
                      snapshot_time(F.col("filename")).alias("snapshot_time"), "rows")


PARSE_SNAPSHOT_LABEL_SQL = """
SELECT filename, replace(filename, '.json', '') AS label,
       strptime(replace(filename, '.json', ''), '%Y-%m-%d_%H-%M-%S') AS snapshot_time,
       count(*) AS rows
FROM station_raw GROUP BY filename"""


def landing_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    """How long after its label each file reached raw; late past an hour."""
    raw = read_raw(spark, folder)
    loads = raw.select("filename", "landed_at").distinct()
    per = loads.groupBy("filename").agg(F.min("landed_at").alias("first_landed"),
                                        F.count(F.lit(1)).alias("loads"))
    per = per.withColumn("snapshot_time", snapshot_time(F.col("filename")))
    delay = F.timestamp_diff("SECOND", F.col("snapshot_time"), F.col("first_landed"))
    return per.select("filename", "snapshot_time", "first_landed",
                      delay.alias("delay_seconds"), "loads",
                      (delay > 3600).alias("late"))


LANDING_DELAY_REPORT_SQL = """
SELECT filename, st AS snapshot_time, fl AS first_landed,
       CAST(trunc((epoch_us(fl) - epoch_us(st)) / 1000000.0) AS BIGINT) AS delay_seconds,
       loads, trunc((epoch_us(fl) - epoch_us(st)) / 1000000.0) > 3600 AS late
FROM (SELECT filename, strptime(replace(filename, '.json', ''), '%Y-%m-%d_%H-%M-%S') AS st,
             min(landed_at) AS fl, count(DISTINCT landed_at) AS loads
      FROM station_raw GROUP BY filename)"""


def raw_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files with repeated rows, repeated loads or stations listed twice."""
    raw = read_raw(spark, folder)
    doc_id = parse_document(F.col("json")).getField("id")
    copies = (raw.groupBy("filename", "landed_at", "json")
              .agg(F.count(F.lit(1)).alias("_c"))
              .withColumn(KEY, doc_id))
    per_file = copies.groupBy("filename").agg(
        F.sum("_c").alias("rows"),
        (F.sum("_c") - F.count(F.lit(1))).alias("exact_repeats"))
    loads = copies.select("filename", "landed_at").distinct().groupBy("filename").agg(
        F.count(F.lit(1)).alias("loads"))
    twice = (copies.where(F.col(KEY).isNotNull())
             .groupBy("filename", "landed_at", KEY).agg(F.count(F.lit(1)).alias("_texts"))
             .where(F.col("_texts") > 1).select("filename", KEY).distinct()
             .groupBy("filename").agg(F.count(F.lit(1)).alias("repeated_stations")))
    out = (per_file.join(loads, "filename")
           .join(twice, "filename", "left")
           .withColumn("repeated_stations", F.coalesce("repeated_stations", F.lit(0)).cast("bigint")))
    return out.where((F.col("exact_repeats") > 0) | (F.col("loads") != 1)
                     | (F.col("repeated_stations") > 0)).select(
        "filename", "rows", "exact_repeats", "loads", "repeated_stations")


RAW_DUPLICATE_REPORT_SQL = """
WITH r AS (SELECT *, json_extract_string(json, '$.id') AS id FROM station_raw),
f AS (SELECT filename, count(*) AS rows,
             count(*) - count(DISTINCT (json, landed_at)) AS exact_repeats,
             count(DISTINCT landed_at) AS loads
      FROM r GROUP BY filename),
t AS (SELECT filename, count(DISTINCT id) AS repeated_stations
      FROM (SELECT filename, landed_at, id FROM r WHERE id IS NOT NULL
            GROUP BY ALL HAVING count(DISTINCT json) > 1)
      GROUP BY filename)
SELECT f.filename, rows, exact_repeats, loads, coalesce(repeated_stations, 0) AS repeated_stations
FROM f LEFT JOIN t USING (filename)
WHERE exact_repeats > 0 OR loads <> 1 OR coalesce(repeated_stations, 0) > 0"""


def snapshot_station_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stations per file, and for full snapshots the change from the previous one.

    Membership is compared as sets of (file, station) rows joined on the
    station, so no snapshot's station list is gathered in one place; only
    the chain of full snapshots (one row per file) is ordered globally.
    """
    docs = publish(spark, project_station(read_raw(spark, folder), keep=("filename",)).select("filename", KEY, TS),
                   "snapshot-members")
    members = docs.where(F.col(KEY).isNotNull()).select("filename", KEY).distinct()
    files = docs.groupBy("filename").agg(F.max(TS).alias("snapshot_time"))
    counts = members.groupBy("filename").agg(F.count(F.lit(1)).alias("stations"))
    files = files.join(counts, "filename", "left").withColumn(
        "stations", F.coalesce("stations", F.lit(0)).cast("bigint"))
    from pyspark.sql import Window
    full = files.where(F.col("stations") > 1).select("filename", "snapshot_time")
    chain = full.withColumn("prev", F.lag("filename").over(Window.orderBy("snapshot_time", "filename")))
    chain = chain.where(F.col("prev").isNotNull()).select("filename", "prev")
    cur = members.join(chain, "filename")
    prev_m = members.select(F.col("filename").alias("prev"), KEY)
    added = cur.join(prev_m, ["prev", KEY], "left_anti").groupBy("filename").agg(
        F.count(F.lit(1)).alias("added"))
    back = chain.join(members.withColumnRenamed("filename", "prev"), "prev")
    dropped = back.join(members, ["filename", KEY], "left_anti").groupBy("filename").agg(
        F.count(F.lit(1)).alias("dropped"))
    out = (files.join(chain, "filename", "left").join(added, "filename", "left")
           .join(dropped, "filename", "left"))
    has_prev = F.col("prev").isNotNull()
    return out.select(
        "filename", "snapshot_time", "stations",
        F.when(has_prev, F.coalesce("added", F.lit(0))).cast("bigint").alias("added"),
        F.when(has_prev, F.coalesce("dropped", F.lit(0))).cast("bigint").alias("dropped"))


SNAPSHOT_STATION_COUNTS_SQL = with_ctes(DOCS_CTE + """,
m AS (SELECT DISTINCT filename, bike_point_id FROM docs WHERE bike_point_id IS NOT NULL),
f AS (SELECT filename, max(extract_timestamp) AS snapshot_time,
             count(DISTINCT bike_point_id) AS stations FROM docs GROUP BY filename),
c AS (SELECT filename, lag(filename) OVER (ORDER BY snapshot_time, filename) AS prev
      FROM f WHERE stations > 1)""", """
SELECT f.filename, f.snapshot_time, f.stations,
       CASE WHEN c.prev IS NOT NULL THEN
         (SELECT count(*) FROM m a WHERE a.filename = f.filename
            AND a.bike_point_id NOT IN (SELECT bike_point_id FROM m b WHERE b.filename = c.prev)) END
         AS added,
       CASE WHEN c.prev IS NOT NULL THEN
         (SELECT count(*) FROM m b WHERE b.filename = c.prev
            AND b.bike_point_id NOT IN (SELECT bike_point_id FROM m a WHERE a.filename = f.filename)) END
         AS dropped
FROM f LEFT JOIN c USING (filename)""")


def unknown_property_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Property keys the base build ignores, with counts and first/last sighting."""
    e = _entries(read_raw(spark, folder)).withColumn(TS, snapshot_time(F.col("filename")))
    known = [k for k, _, _ in spec.PIVOT_KEYS] + list(spec.EXCLUDED_KEYS)
    e = e.where(F.col("key").isNotNull() & ~F.col("key").isin(*known))
    per = e.groupBy("key", KEY).agg(F.count(F.lit(1)).alias("_n"),
                                    F.min(TS).alias("_f"), F.max(TS).alias("_l"))
    return per.groupBy("key").agg(
        F.sum("_n").alias("entries"), F.count(KEY).alias("stations"),
        F.min("_f").alias("first_seen"), F.max("_l").alias("last_seen"))


UNKNOWN_PROPERTY_KEYS_SQL = with_ctes(_ENTRIES_CTE, """
SELECT key, count(*) AS entries, count(DISTINCT bike_point_id) AS stations,
       min(extract_timestamp) AS first_seen, max(extract_timestamp) AS last_seen
FROM ents
WHERE key IS NOT NULL AND key NOT IN ('Installed', 'Locked', 'InstallDate', 'RemovalDate',
      'Temporary', 'NbEmptyDocks', 'NbDocks', 'NbStandardBikes', 'NbEBikes', 'NbBikes',
      'TerminalName')
GROUP BY key""")


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level fields of raw documents, by JSON type, with counts."""
    raw = read_raw(spark, folder)
    fields = raw.select(F.explode(F.from_json("json", "map<string,variant>")).alias("field", "v"))
    t = F.schema_of_variant("v")
    json_type = (F.when(t.startswith("OBJECT"), "object")
                 .when(t.startswith("ARRAY"), "array")
                 .when(t == "STRING", "string")
                 .when(t == "BOOLEAN", "boolean")
                 .when(t == "VOID", "null")
                 .otherwise("number"))
    return fields.groupBy("field", json_type.alias("json_type")).agg(
        F.count(F.lit(1)).alias("documents"))


PAYLOAD_FIELD_PROFILE_SQL = """
SELECT field, CASE t WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                     WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                     WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS documents
FROM (SELECT field, json_type(json, '$."' || field || '"') AS t
      FROM (SELECT json, unnest(json_keys(json)) AS field FROM station_raw
            WHERE json_type(json) = 'OBJECT'))
GROUP BY ALL"""


def property_modified_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Age of property modification times relative to their snapshot."""
    base = base_of(spark, folder).where(F.col("modified").isNotNull())
    lag = F.timestamp_diff("SECOND", F.col("modified"), F.col(TS))
    b = base.select(TS, lag.alias("_lag"))
    return b.groupBy(TS).agg(
        F.count(F.lit(1)).alias("rows"), F.min("_lag").alias("min_lag_s"),
        F.max("_lag").alias("max_lag_s"), F.avg("_lag").alias("avg_lag_s"),
        F.count(F.when(F.col("_lag") > 900, 1)).alias("stale_rows"))


PROPERTY_MODIFIED_LAG_SQL = with_ctes(BASE_CTE + """,
l AS (SELECT extract_timestamp,
             CAST(trunc((epoch_us(extract_timestamp) - epoch_us(modified)) / 1000000.0) AS BIGINT) AS g
      FROM base WHERE modified IS NOT NULL)""", """
SELECT extract_timestamp, count(*) AS rows, min(g) AS min_lag_s, max(g) AS max_lag_s,
       avg(g) AS avg_lag_s, count(*) FILTER (WHERE g > 900) AS stale_rows
FROM l GROUP BY 1""")


def _is_number(text: Column) -> Column:
    """Whether the text is a plain decimal number; "NaN" and "1d" are none, though they cast."""
    return F.coalesce(text.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), F.lit(False))


def quarantine_split(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (clean, quarantine).

    The quarantine holds every raw row with at least one problem that would
    make it fail or vanish in the base build, with sorted reason codes.
    Each row is checked once: both parts are read from the written reasons.
    """
    # Columns of their own, so that the many checks below share one parse.
    parsed = raw.select("filename", "json", "landed_at", parse_document(F.col("json")).alias("doc"))
    parsed = parsed.withColumn("bag", property_bag(F.col("json"), F.col("doc")))
    doc, bag = F.col("doc"), F.col("bag")
    keys = F.transform(bag, lambda e: e.getField("key"))
    kept = F.filter(keys, lambda k: k.isNotNull() & ~k.isin(*spec.EXCLUDED_KEYS))

    def any_entry(keys_of_kind, bad):
        return F.exists(bag, lambda e: e.getField("key").isin(*keys_of_kind)
                        & e.getField("value").isNotNull() & bad(e.getField("value")))

    flags = [k for k, _, kind in spec.PIVOT_KEYS if kind == "boolean"]
    counters = [k for k, _, kind in spec.PIVOT_KEYS if kind == "bigint"]
    lat, lon = doc.getField("lat"), doc.getField("lon")
    checks = [
        ("bad_coordinates", ~_is_number(lat) | ~_is_number(lon)),
        ("bad_counter", F.coalesce(any_entry(counters, lambda v: ~v.rlike(r"\A[0-9]+\z")),
                                   F.lit(False))),
        ("bad_flag", F.coalesce(any_entry(flags, lambda v: ~F.lower(v).isin("true", "false")),
                                F.lit(False))),
        ("bad_modified", F.coalesce(F.exists(bag, lambda e: e.getField("modified").isNotNull()
                                             & e.getField("modified").try_cast("timestamp_ntz").isNull()),
                                    F.lit(False))),
        ("missing_id", doc.getField("id").isNull()),
        ("no_kept_properties", (F.size(bag) > 0) & (F.size(kept) == 0)),
        ("no_properties", bag.isNull() | (F.size(bag) == 0)),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]))
    tagged = staged(parsed.select("filename", "json", "landed_at", reasons.alias("reasons")), "checked-documents")
    bad = tagged.where(F.size("reasons") > 0)
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    return clean, bad


def quarantine_bad_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that would fail or vanish in the base build, with reasons.

    The quarantine is written as its own table and the load continues with
    the clean rows: base is built from them and written beside it.
    """
    from dockline.operators.base import build_base
    from dockline.operators.tables import replace
    from dockline.session import work_dir
    clean, bad = quarantine_split(read_raw(spark, folder))
    root = work_dir(spark, "quarantine")
    replace(bad, f"{root}/quarantine")
    replace(build_base(clean), f"{root}/base")
    return spark.read.schema(bad.schema).parquet(f"{root}/quarantine")


QUARANTINE_BAD_DOCUMENTS_SQL = """
WITH d AS (
  SELECT filename, json, landed_at,
         json_extract_string(json, '$.id') AS id,
         json_extract_string(json, '$.lat') AS lat, json_extract_string(json, '$.lon') AS lon,
         CASE WHEN json_type(json, '$.additionalProperties') = 'ARRAY'
              THEN json_extract(json, '$.additionalProperties') END AS bag
  FROM station_raw
),
e AS (
  SELECT filename, json, landed_at, id, lat, lon, bag,
         (SELECT list({'k': json_extract_string(x, '$.key'), 'v': json_extract_string(x, '$.value'),
                       'm': json_extract_string(x, '$.modified')})
          FROM (SELECT unnest(json_extract(bag, '$[*]')) AS x)) AS es
  FROM d
),
r AS (
  SELECT filename, json, landed_at, list_sort(list_filter([
    CASE WHEN TRY_CAST(lat AS DOUBLE) IS NULL OR TRY_CAST(lon AS DOUBLE) IS NULL THEN 'bad_coordinates' END,
    CASE WHEN len(list_filter(es, lambda x: x.k IN ('NbEmptyDocks', 'NbDocks', 'NbStandardBikes', 'NbEBikes')
                   AND x.v IS NOT NULL AND NOT regexp_full_match(x.v, '[0-9]+'))) > 0 THEN 'bad_counter' END,
    CASE WHEN len(list_filter(es, lambda x: x.k IN ('Installed', 'Locked', 'Temporary')
                   AND x.v IS NOT NULL AND lower(x.v) NOT IN ('true', 'false'))) > 0 THEN 'bad_flag' END,
    CASE WHEN len(list_filter(es, lambda x: x.m IS NOT NULL AND TRY_CAST(regexp_replace(x.m,
                   '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) IS NULL)) > 0 THEN 'bad_modified' END,
    CASE WHEN id IS NULL THEN 'missing_id' END,
    CASE WHEN coalesce(len(es), 0) > 0 AND len(list_filter(es, lambda x: x.k IS NOT NULL
                   AND x.k NOT IN ('NbBikes', 'TerminalName'))) = 0 THEN 'no_kept_properties' END,
    CASE WHEN coalesce(len(es), 0) = 0 THEN 'no_properties' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM e
)
SELECT * FROM r WHERE len(reasons) > 0"""


def fact_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Station snapshots present more than once in the fact after the append."""
    fact = append_fact(spark, folder)
    per_value = fact.groupBy(KEY, TS, "nb_empty_docks", "nb_e_bikes", "nb_standard_bikes").agg(
        F.count(F.lit(1)).alias("_c"))
    per_key = per_value.groupBy(KEY, TS).agg(
        F.sum("_c").alias("copies"), F.count(F.lit(1)).alias("distinct_values"))
    return per_key.where(F.col("copies") > 1)


FACT_DUPLICATE_KEYS_SQL = with_ctes(BASE_CTE + """,
fact AS (
  SELECT bike_point_id, extract_timestamp, nb_empty_docks, nb_e_bikes, nb_standard_bikes
  FROM fact_history
  UNION ALL
  SELECT bike_point_id, extract_timestamp, nb_empty_docks, nb_e_bikes, nb_standard_bikes
  FROM base
  WHERE extract_timestamp > (SELECT coalesce(max(extract_timestamp),
                                             TIMESTAMP '1900-01-01 00:00:00') FROM fact_history)
)""", """
SELECT bike_point_id, extract_timestamp, count(*) AS copies,
       count(DISTINCT (nb_empty_docks, nb_e_bikes, nb_standard_bikes)) AS distinct_values
FROM fact GROUP BY 1, 2 HAVING count(*) > 1""")


def fact_history_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the existing fact table with the feed for the same snapshots."""
    cols = list(spec.FACT_COLUMNS)
    left = read_fact_history(spark, folder).where(
        F.col(KEY).isNotNull() & F.col(TS).isNotNull()).distinct()
    right = build_fact(base_of(spark, folder)).distinct()
    r = right.select(*[F.col(c).alias(f"r_{c}") for c in cols])
    match = left.join(r, [left[c].eqNullSafe(r[f"r_{c}"]) for c in cols]).select(
        KEY, TS).distinct().withColumn("_m", F.lit(True))
    lk = left.select(KEY, TS).distinct().withColumn("_l", F.lit(True))
    rk = right.select(F.col(KEY).alias("_rid"), F.col(TS).alias("_rts")).distinct()
    keys = lk.join(rk, lk[KEY].eqNullSafe(rk["_rid"]) & lk[TS].eqNullSafe(rk["_rts"]), "full")
    keys = keys.select(F.coalesce(F.col(KEY), F.col("_rid")).alias(KEY),
                       F.coalesce(F.col(TS), F.col("_rts")).alias(TS),
                       F.col("_l").isNotNull().alias("_in_l"),
                       F.col("_rts").isNotNull().alias("_in_r"))
    out = keys.join(match, [keys[KEY].eqNullSafe(match[KEY]), keys[TS].eqNullSafe(match[TS])],
                    "left").select(keys[KEY], keys[TS], "_in_l", "_in_r", "_m")
    status = (F.when(~F.col("_in_r"), "only_fact").when(~F.col("_in_l"), "only_feed")
              .when(F.col("_m").isNotNull(), "match").otherwise("differ"))
    return out.select(KEY, TS, status.alias("status"))


FACT_HISTORY_RECONCILIATION_SQL = with_ctes(BASE_CTE + """,
l AS (SELECT DISTINCT bike_point_id, extract_timestamp, nb_empty_docks, nb_e_bikes, nb_standard_bikes
      FROM fact_history WHERE bike_point_id IS NOT NULL AND extract_timestamp IS NOT NULL),
r AS (SELECT DISTINCT bike_point_id, extract_timestamp, nb_empty_docks, nb_e_bikes, nb_standard_bikes
      FROM base),
k AS (SELECT bike_point_id, extract_timestamp FROM l UNION SELECT bike_point_id, extract_timestamp FROM r)""", """
SELECT k.bike_point_id, k.extract_timestamp,
  CASE WHEN NOT EXISTS (SELECT 1 FROM r WHERE r.bike_point_id IS NOT DISTINCT FROM k.bike_point_id
                        AND r.extract_timestamp IS NOT DISTINCT FROM k.extract_timestamp) THEN 'only_fact'
       WHEN NOT EXISTS (SELECT 1 FROM l WHERE l.bike_point_id IS NOT DISTINCT FROM k.bike_point_id
                        AND l.extract_timestamp IS NOT DISTINCT FROM k.extract_timestamp) THEN 'only_feed'
       WHEN EXISTS (SELECT 1 FROM l JOIN r ON l.bike_point_id = r.bike_point_id
                    AND l.extract_timestamp = r.extract_timestamp
                    AND l.nb_empty_docks IS NOT DISTINCT FROM r.nb_empty_docks
                    AND l.nb_e_bikes IS NOT DISTINCT FROM r.nb_e_bikes
                    AND l.nb_standard_bikes IS NOT DISTINCT FROM r.nb_standard_bikes
                    WHERE l.bike_point_id IS NOT DISTINCT FROM k.bike_point_id
                    AND l.extract_timestamp IS NOT DISTINCT FROM k.extract_timestamp) THEN 'match'
       ELSE 'differ' END AS status
FROM k""")


# -- dimension checks -----------------------------------------------------

def dim_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stations whose existing history breaks type-2 rules, with counts.

    Overlapping pairs are counted with a sweep over interval start and end
    events instead of pairing rows: at each interval's start, the intervals
    already started and not yet ended are exactly those it overlaps.
    Intervals of zero length contain no instant and overlap nothing.
    """
    dim = read_dim_history(spark, folder).where(F.col(KEY).isNotNull())
    per = dim.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("valid_to").isNull(), 1)).alias("open_rows"),
        F.count(F.when(F.col("valid_to") < F.col("valid_from"), 1)).alias("reversed_rows"))
    distinct_rows = dim.distinct()
    nd = distinct_rows.groupBy(KEY).agg(F.count(F.lit(1)).alias("_distinct"))
    iv = distinct_rows.where(F.col("valid_from").isNotNull()
                             & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))
    # A tie-break among events at the same instant; the pair total does not
    # depend on how ties are ordered, so any unique value will do.
    iv = iv.withColumn("_tb", F.monotonically_increasing_id())
    starts = iv.select(KEY, F.col("valid_from").alias("_t"), F.lit(1).alias("_type"), "_tb",
                       F.lit(1).alias("_d"))
    ends = iv.where(F.col("valid_to").isNotNull()).select(
        KEY, F.col("valid_to").alias("_t"), F.lit(0).alias("_type"), "_tb", F.lit(-1).alias("_d"))
    events = starts.unionByName(ends)
    swept = with_running_sum(events, KEY, ["_t", "_type", "_tb"], F.col("_d"),
                             bucket=day_bucket(F.col("_t")), name="_active")
    pairs = swept.where(F.col("_type") == 1).groupBy(KEY).agg(
        F.sum(F.col("_active") - 1).alias("overlapping_pairs"))
    out = (per.join(nd, KEY).join(pairs, KEY, "left")
           .select(KEY, "open_rows", "reversed_rows",
                   (F.col("_rows") - F.col("_distinct")).alias("repeated_rows"),
                   F.coalesce("overlapping_pairs", F.lit(0)).cast("bigint").alias("overlapping_pairs")))
    return out.where((F.col("open_rows") != 1) | (F.col("reversed_rows") > 0)
                     | (F.col("repeated_rows") > 0) | (F.col("overlapping_pairs") > 0))


DIM_INTEGRITY_CHECK_SQL = """
WITH d AS (SELECT * FROM dim_history WHERE bike_point_id IS NOT NULL),
dd AS (SELECT DISTINCT * FROM d),
iv AS (SELECT *, row_number() OVER () AS i FROM dd
       WHERE valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to > valid_from)),
p AS (SELECT a.bike_point_id, count(*) AS n FROM iv a JOIN iv b
        ON a.bike_point_id = b.bike_point_id AND a.i < b.i
       AND (b.valid_to IS NULL OR a.valid_from < b.valid_to)
       AND (a.valid_to IS NULL OR b.valid_from < a.valid_to)
      GROUP BY 1),
s AS (SELECT bike_point_id, count(*) FILTER (WHERE valid_to IS NULL) AS open_rows,
             count(*) FILTER (WHERE valid_to < valid_from) AS reversed_rows,
             count(*) - (SELECT count(*) FROM dd WHERE dd.bike_point_id = d.bike_point_id) AS repeated_rows
      FROM d GROUP BY bike_point_id)
SELECT s.*, coalesce(p.n, 0) AS overlapping_pairs FROM s LEFT JOIN p USING (bike_point_id)
WHERE open_rows <> 1 OR reversed_rows > 0 OR repeated_rows > 0 OR coalesce(p.n, 0) > 0"""


def repair_dimension(dim: DataFrame) -> DataFrame:
    """Rewrite a dimension into valid type-2 form.

    Exact repeats and rows that are reversed or lack a start or a station
    are dropped; of rows sharing a station and ``valid_from`` the least in
    attribute order is kept; each ``valid_to`` becomes the next row's
    ``valid_from`` and the last is open.
    """
    attrs = [c for c in spec.CONFIG_COLUMNS if c != KEY]
    ok = dim.where(F.col(KEY).isNotNull() & F.col("valid_from").isNotNull()
                   & ~F.coalesce(F.col("valid_to") < F.col("valid_from"), F.lit(False)))
    first = ok.groupBy(KEY, "valid_from").agg(F.min(F.struct(*attrs)).alias("_a"))
    seq = with_neighbour(first, KEY, ["valid_from"], ["valid_from"],
                         bucket=day_bucket(F.col("valid_from")), direction="next")
    return seq.select(KEY, *[F.col(f"_a.{c}").alias(c) for c in attrs], "valid_from",
                      F.col("next_valid_from").alias("valid_to"))


def dim_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The existing dimension rewritten into valid type-2 form, written as the
    new dimension table."""
    return publish(spark, repair_dimension(read_dim_history(spark, folder)), "dimension")


DIM_REPAIR_SQL = """
WITH k AS (SELECT * FROM dim_history WHERE bike_point_id IS NOT NULL AND valid_from IS NOT NULL
           AND NOT coalesce(valid_to < valid_from, false)),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bike_point_id, valid_from
        ORDER BY lat NULLS FIRST, lon NULLS FIRST, common_name NULLS FIRST, nb_docks NULLS FIRST,
                 installed NULLS FIRST, locked NULLS FIRST, install_date NULLS FIRST,
                 removal_date NULLS FIRST) AS r FROM k) WHERE r = 1)
SELECT bike_point_id, lat, lon, common_name, nb_docks, installed, locked, install_date,
       removal_date, valid_from,
       lead(valid_from) OVER (PARTITION BY bike_point_id ORDER BY valid_from) AS valid_to
FROM f"""
