"""DuckDB reference SQL for the audit jobs, over views named after the stored tables."""

from wxledger.plans.sql_fragments import CATALOG, TIME_PATTERN, TIMED, clean, value
from wxledger.schemas import MEASURE_TYPES, MEASURES

RUN_DAY = "2024-03-15"

STATION_LOAD_LAG_SQL = f"""
WITH {CATALOG},
marks AS (SELECT station, max(date) AS mark FROM hrly_wx GROUP BY station)
SELECT c.station, m.mark, CAST(datediff('day', CAST(m.mark AS DATE), DATE '{RUN_DAY}') AS INTEGER) AS lag_days
FROM (SELECT DISTINCT station FROM catalog) c LEFT JOIN marks m USING (station)
"""

FETCH_FAILURE_REPORT_SQL = """
WITH delivered AS (SELECT DISTINCT fetch_id FROM obs_raw)
SELECT f.station, count(*) AS n_requests,
       count(*) FILTER (WHERE f.status <> 200) AS n_failed,
       count(*) FILTER (WHERE f.status = 200 AND d.fetch_id IS NULL) AS n_empty,
       max(f.requested_at) FILTER (WHERE f.status <> 200) AS last_failure
FROM fetches f LEFT JOIN delivered d USING (fetch_id)
GROUP BY f.station
"""

LATE_REPORT_AUDIT_SQL = f"""
WITH {TIMED},
marks AS (SELECT station, max(date) AS mark FROM hrly_wx GROUP BY station),
late AS (
    SELECT h.STATION AS station, h.hr, m.mark FROM hourly h JOIN marks m ON h.STATION = m.station
    WHERE CAST(h.hr AS DATE) <= CAST(m.mark AS DATE)
)
SELECT station, mark, count(*) AS late_rows,
       (SELECT count(DISTINCT l2.hr) FROM late l2
        WHERE l2.station = late.station
          AND NOT EXISTS (SELECT 1 FROM hrly_wx w WHERE w.station = l2.station AND w.date = l2.hr)) AS unstored_hours
FROM late GROUP BY station, mark
"""

FILTER_REPORT_TYPES_SQL = "SELECT * FROM obs_raw WHERE REPORT_TYPE IN ('FM-12', 'FM-15', 'FM-16')"

CLEAN_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, raw, {clean('raw')} AS cleaned "
    f"FROM (SELECT DISTINCT {m} AS raw FROM obs_raw WHERE {m} IS NOT NULL)"
    for m in MEASURES
)

FILL_AND_CAST_MEASURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, raw, {f"trunc({value('raw', False)})" if MEASURE_TYPES[m] == 'bigint' else value('raw', False)} AS value "
    f"FROM (SELECT DISTINCT {m} AS raw FROM obs_raw)"
    for m in MEASURES
)

ROUND_TO_HOUR_SQL = f"""
WITH {TIMED}
SELECT DISTINCT DATE, hr AS rounded FROM timed
"""

PARSE_OBSERVATION_TIME_SQL = f"""
SELECT fetch_id, seq, STATION, DATE FROM obs_raw
WHERE NOT coalesce(regexp_matches(DATE, '{TIME_PATTERN}') AND TRY_CAST(substr(DATE, 1, 10) AS DATE) IS NOT NULL, false)
"""

_DEDUP = """
dedup AS (
    SELECT STATION, hr, fetch_id, seq, SOURCE FROM (
        SELECT *, row_number() OVER (PARTITION BY STATION, hr
                  ORDER BY SOURCE DESC NULLS LAST, fetch_id DESC, seq DESC) AS rn_ FROM hourly)
    WHERE rn_ = 1
)"""

DEDUP_HOURLY_SQL = f"""
WITH {TIMED}, {_DEDUP}
SELECT STATION, hr AS date, fetch_id, seq, SOURCE FROM dedup
"""

DEDUP_EXACT_TIME_SQL = f"""
WITH {TIMED}
SELECT STATION, DATE, fetch_id, seq, SOURCE FROM (
    SELECT *, row_number() OVER (PARTITION BY STATION, DATE ORDER BY
              CASE WHEN regexp_matches(SOURCE, '^[+-]?[0-9]+$') THEN TRY_CAST(SOURCE AS BIGINT) END DESC NULLS LAST,
              fetch_id DESC, seq DESC) AS rn_ FROM hourly)
WHERE rn_ = 1
"""

TRIM_LAST_DAY_SQL = f"""
WITH {TIMED}, {_DEDUP},
last_days AS (SELECT STATION, CAST(max(hr) AS DATE) AS last_day FROM dedup GROUP BY STATION)
SELECT d.STATION, d.hr AS date, d.fetch_id, d.seq, d.SOURCE
FROM dedup d JOIN last_days l USING (STATION) WHERE CAST(d.hr AS DATE) < l.last_day
"""

LAST_DAY_PER_STATION_SQL = f"""
WITH {TIMED}
SELECT STATION, CAST(max(hr) AS DATE) AS last_day FROM hourly GROUP BY STATION
"""

SORT_BY_TIME_SOURCE_SQL = f"""
WITH {TIMED}
SELECT fetch_id, seq, row_number() OVER (ORDER BY ts, SOURCE ASC NULLS FIRST, fetch_id, seq) AS rank_no FROM timed
"""

SORT_BY_SOURCE_SQL = """
SELECT fetch_id, seq, row_number() OVER (ORDER BY
       CASE WHEN regexp_matches(SOURCE, '^[+-]?[0-9]+$') THEN TRY_CAST(SOURCE AS BIGINT) END ASC NULLS FIRST,
       fetch_id, seq) AS rank_no
FROM obs_raw
"""


def _kind_counts(m: str) -> str:
    return f"""SELECT '{m}' AS measure, count(*) AS n_rows,
       count(*) FILTER (WHERE {m} IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_matches({m}, '^\\s*$')) AS n_blank,
       count(*) FILTER (WHERE regexp_matches({m}, '^[+-]?[0-9]+(\\.[0-9]+)?$')) AS n_numeric,
       count(*) FILTER (WHERE regexp_matches({m}, '^[+-]?[0-9]+(\\.[0-9]+)?s$')) AS n_suspect,
       count(*) FILTER (WHERE {m} = 'T') AS n_trace,
       count(*) FILTER (WHERE {m} = 'VRB') AS n_variable,
       count(*) FILTER (WHERE {m} IS NOT NULL AND NOT regexp_matches({m}, '^\\s*$')
                        AND NOT regexp_matches({m}, '^[+-]?[0-9]+(\\.[0-9]+)?s?$')
                        AND {m} NOT IN ('T', 'VRB')) AS n_other
FROM obs_raw"""


MEASURE_FLAG_PROFILE_SQL = "\nUNION ALL\n".join(_kind_counts(m) for m in MEASURES)

STORE_KEY_AUDIT_SQL = f"""
WITH {CATALOG},
per_key AS (SELECT station, count(*) - 1 AS extra FROM hrly_wx GROUP BY station, station_name, date),
checks AS (
    SELECT 'duplicate_key' AS "check", station, CAST(sum(extra) AS BIGINT) AS n_rows FROM per_key GROUP BY station
    UNION ALL
    SELECT 'not_on_hour', station, count(*) FROM hrly_wx
    WHERE minute(date) <> 0 OR second(date) <> 0 GROUP BY station
    UNION ALL
    SELECT 'unknown_station', station, count(*) FROM hrly_wx
    WHERE station NOT IN (SELECT station FROM names) GROUP BY station
    UNION ALL
    SELECT 'name_differs', w.station, count(*) FROM hrly_wx w JOIN names n USING (station)
    WHERE w.station_name IS DISTINCT FROM n.station_name GROUP BY w.station
)
SELECT "check", station, n_rows FROM checks WHERE n_rows > 0
"""

HOURLY_GAP_REPORT_SQL = """
WITH spans AS (SELECT station, min(date) AS lo, max(date) AS hi FROM hrly_wx GROUP BY station),
hours AS (
    SELECT station, unnest(generate_series(
        CASE WHEN lo = date_trunc('hour', lo) THEN lo ELSE date_trunc('hour', lo) + INTERVAL 1 HOUR END,
        hi, INTERVAL 1 HOUR)) AS h
    FROM spans
)
SELECT station, CAST(h AS DATE) AS day, CAST(count(*) AS INTEGER) AS missing_hours
FROM hours
WHERE NOT EXISTS (SELECT 1 FROM hrly_wx w WHERE w.station = hours.station AND w.date = hours.h)
GROUP BY station, CAST(h AS DATE)
"""

RENAMED_STATION_HOURS_SQL = """
SELECT station, date, count(DISTINCT station_name) AS n_names FROM hrly_wx
GROUP BY station, date HAVING count(DISTINCT station_name) >= 2
"""

BUSIEST_STATION_HOURS_SQL = f"""
WITH {TIMED},
counts AS (SELECT STATION, hr, count(*) AS n_reports FROM hourly GROUP BY STATION, hr)
SELECT STATION, hr AS date, n_reports, CAST(rank_no AS INTEGER) AS rank_no FROM (
    SELECT *, row_number() OVER (ORDER BY n_reports DESC, STATION, hr) AS rank_no FROM counts)
WHERE rank_no <= 20
"""

STATION_MONTH_SUMMARY_SQL = """
WITH hours AS (
    SELECT station, date, arg_min(hourlydrybulbtemperature, station_name) AS t,
           arg_min(hourlyprecipitation, station_name) AS p
    FROM hrly_wx GROUP BY station, date
)
SELECT station, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_hours,
       min(t) AS min_drybulb, max(t) AS max_drybulb, avg(t) AS mean_drybulb, sum(p) AS precipitation
FROM hours GROUP BY station, CAST(date_trunc('month', date) AS DATE)
"""
