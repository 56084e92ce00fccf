"""SQL building blocks shared by the SQL statements of the jobs.

They are DuckDB SQL over the feed's tables registered as views under their
own names, and they state the same rules as the DataFrame code, in plain
relational form, for the tests to compare against.
"""

# Station documents with their fields, parsed from the raw JSON text.
DOCS_CTE = r"""
docs AS (
  SELECT json, filename, landed_at,
         json_extract_string(json, '$.id') AS bike_point_id,
         TRY_CAST(json_extract_string(json, '$.lat') AS DOUBLE) AS lat,
         TRY_CAST(json_extract_string(json, '$.lon') AS DOUBLE) AS lon,
         json_extract_string(json, '$.commonName') AS common_name,
         CASE WHEN json_type(json, '$.additionalProperties') = 'ARRAY'
              THEN json_extract(json, '$.additionalProperties') END AS bag,
         strptime(replace(regexp_extract(filename, '[^/]*$'), '.json', ''),
                  '%Y-%m-%d_%H-%M-%S') AS extract_timestamp
  FROM station_raw
)"""

# One row per kept property entry.
PROPS_CTE = DOCS_CTE + r""",
entries AS (
  SELECT d.landed_at, d.filename, d.bike_point_id, d.lat, d.lon, d.common_name,
         d.extract_timestamp, unnest(json_extract(d.bag, '$[*]')) AS entry
  FROM docs d WHERE d.bag IS NOT NULL
),
props AS (
  SELECT landed_at, filename, bike_point_id, lat, lon, common_name, extract_timestamp,
         json_extract_string(entry, '$.key') AS key,
         json_extract_string(entry, '$.value') AS value,
         TRY_CAST(regexp_replace(json_extract_string(entry, '$.modified'),
                  '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS modified
  FROM entries
  WHERE json_extract_string(entry, '$.key') IS NOT NULL
    AND json_extract_string(entry, '$.key') NOT IN ('NbBikes', 'TerminalName')
)"""


def feed_date_sql(s: str) -> str:
    """SQL for a feed date: ISO yyyy-MM-dd or all-digit epoch milliseconds."""
    ms = f"TRY_CAST({s} AS BIGINT)"
    return (
        f"CASE WHEN regexp_full_match({s}, '[0-9]+') THEN "
        f"CASE WHEN {ms} // 86400000 BETWEEN -719162 AND 2932896 "
        f"THEN DATE '1970-01-01' + CAST({ms} // 86400000 AS INTEGER) END "
        f"WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) END"
    )


PIVOT_SQL_COLUMNS = """
  max(CASE WHEN key = 'Installed' THEN value END) AS installed,
  max(CASE WHEN key = 'Locked' THEN value END) AS locked,
  max(CASE WHEN key = 'InstallDate' THEN value END) AS install_date,
  max(CASE WHEN key = 'RemovalDate' THEN value END) AS removal_date,
  max(CASE WHEN key = 'Temporary' THEN value END) AS temporary,
  max(CASE WHEN key = 'NbEmptyDocks' THEN value END) AS nb_empty_docks,
  max(CASE WHEN key = 'NbDocks' THEN value END) AS nb_docks,
  max(CASE WHEN key = 'NbStandardBikes' THEN value END) AS nb_standard_bikes,
  max(CASE WHEN key = 'NbEBikes' THEN value END) AS nb_e_bikes"""

CAST_SQL_COLUMNS = f"""
  CAST(installed AS BOOLEAN) AS installed,
  CAST(locked AS BOOLEAN) AS locked,
  {feed_date_sql('install_date')} AS install_date,
  {feed_date_sql('removal_date')} AS removal_date,
  CAST(temporary AS BOOLEAN) AS temporary,
  CAST(nb_empty_docks AS BIGINT) AS nb_empty_docks,
  CAST(nb_docks AS BIGINT) AS nb_docks,
  CAST(nb_standard_bikes AS BIGINT) AS nb_standard_bikes,
  CAST(nb_e_bikes AS BIGINT) AS nb_e_bikes"""

# The typed base table.
BASE_CTE = PROPS_CTE + f""",
pivoted AS (
  SELECT bike_point_id, lat, lon, common_name, extract_timestamp, modified,{PIVOT_SQL_COLUMNS}
  FROM props
  GROUP BY bike_point_id, lat, lon, common_name, extract_timestamp, modified
),
base AS (
  SELECT bike_point_id, lat, lon, common_name, extract_timestamp, modified,{CAST_SQL_COLUMNS}
  FROM pivoted
)"""

# Observations: one row per station and snapshot, greatest value per column.
OBS_CTE = BASE_CTE + """,
obs AS (
  SELECT bike_point_id, extract_timestamp,
         max(lat) AS lat, max(lon) AS lon, max(common_name) AS common_name,
         max(modified) AS modified, bool_or(installed) AS installed,
         bool_or(locked) AS locked, max(install_date) AS install_date,
         max(removal_date) AS removal_date, bool_or(temporary) AS temporary,
         max(nb_empty_docks) AS nb_empty_docks, max(nb_docks) AS nb_docks,
         max(nb_standard_bikes) AS nb_standard_bikes, max(nb_e_bikes) AS nb_e_bikes,
         coalesce(max(modified), extract_timestamp) AS ord
  FROM base WHERE bike_point_id IS NOT NULL
  GROUP BY bike_point_id, extract_timestamp
)"""

# The type-2 dimension rebuilt from all observations.
DIM_CTE = OBS_CTE + """,
seq AS (
  SELECT *, lag(locked) OVER w AS p_locked, lag(nb_docks) OVER w AS p_docks,
         lag(removal_date) OVER w AS p_removal,
         row_number() OVER w AS rn
  FROM obs
  WINDOW w AS (PARTITION BY bike_point_id ORDER BY ord, extract_timestamp)
),
starts AS (
  SELECT * FROM seq
  WHERE rn = 1 OR locked IS DISTINCT FROM p_locked
     OR nb_docks IS DISTINCT FROM p_docks OR removal_date IS DISTINCT FROM p_removal
),
dim AS (
  SELECT bike_point_id, lat, lon, common_name, nb_docks, installed, locked,
         install_date, removal_date, ord AS valid_from,
         lead(ord) OVER (PARTITION BY bike_point_id ORDER BY ord, extract_timestamp) AS valid_to
  FROM starts
)"""


def with_ctes(ctes: str, select: str) -> str:
    return f"WITH {ctes.strip()}\n{select.strip()}"


# The existing dimension with the feed applied: current rows act as
# observations at their valid_from; all other rows are kept.
APPLIED_CTE = OBS_CTE + """,
dd AS (SELECT DISTINCT * FROM dim_history),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY bike_point_id
      ORDER BY valid_from DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST,
               common_name DESC NULLS LAST, nb_docks DESC NULLS LAST,
               installed DESC NULLS LAST, locked DESC NULLS LAST,
               install_date DESC NULLS LAST, removal_date DESC NULLS LAST) AS rn
    FROM dd WHERE bike_point_id IS NOT NULL AND valid_to IS NULL)
  WHERE rn = 1
),
kept AS (SELECT * FROM dd EXCEPT SELECT * FROM cur),
aseq0 AS (
  SELECT bike_point_id, lat, lon, common_name, nb_docks, installed, locked,
         install_date, removal_date, ord, extract_timestamp FROM obs
  UNION ALL
  SELECT bike_point_id, lat, lon, common_name, nb_docks, installed, locked,
         install_date, removal_date, valid_from AS ord,
         CAST(NULL AS TIMESTAMP) AS extract_timestamp FROM cur
),
aseq AS (
  SELECT *, lag(locked) OVER w AS p_locked, lag(nb_docks) OVER w AS p_docks,
         lag(removal_date) OVER w AS p_removal, row_number() OVER w AS rn
  FROM aseq0
  WINDOW w AS (PARTITION BY bike_point_id ORDER BY ord NULLS FIRST, extract_timestamp NULLS FIRST)
),
astarts AS (
  SELECT * FROM aseq
  WHERE rn = 1 OR locked IS DISTINCT FROM p_locked
     OR nb_docks IS DISTINCT FROM p_docks OR removal_date IS DISTINCT FROM p_removal
),
applied AS (
  SELECT * FROM kept
  UNION ALL
  SELECT bike_point_id, lat, lon, common_name, nb_docks, installed, locked,
         install_date, removal_date, ord AS valid_from,
         lead(ord) OVER (PARTITION BY bike_point_id
                         ORDER BY ord NULLS FIRST, extract_timestamp NULLS FIRST) AS valid_to
  FROM astarts
)"""


# Base built per load (distinct landed_at), with each load's mark: the
# newest snapshot in the fact table before that load.
LOADS_CTE = PROPS_CTE + f""",
lpivot AS (
  SELECT landed_at, filename, bike_point_id, lat, lon, common_name, extract_timestamp, modified,
  {PIVOT_SQL_COLUMNS}
  FROM props
  GROUP BY landed_at, filename, bike_point_id, lat, lon, common_name, extract_timestamp, modified
),
lbase AS (
  SELECT landed_at, filename, bike_point_id, lat, lon, common_name, extract_timestamp, modified,
  {CAST_SQL_COLUMNS}
  FROM lpivot
),
lmax AS (SELECT landed_at, max(extract_timestamp) AS m FROM lbase GROUP BY landed_at),
lmark AS (
  SELECT landed_at,
         greatest(coalesce((SELECT max(extract_timestamp) FROM fact_history),
                           TIMESTAMP '1900-01-01 00:00:00'),
                  coalesce(max(m) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING
                                        AND 1 PRECEDING), TIMESTAMP '1900-01-01 00:00:00')) AS mark
  FROM lmax
),
lfact AS (SELECT b.*, k.mark, coalesce(b.extract_timestamp > k.mark, false) AS passed
          FROM lbase b JOIN lmark k USING (landed_at))"""
