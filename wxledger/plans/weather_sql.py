"""DuckDB reference SQL for the weather jobs, over views named after the stored tables."""

from wxledger.plans.sql_fragments import CATALOG, HOURLY_OUT, TIMED, best_hourly, named, settle, typed_measures

RUN_DAY = "2024-03-15"
NEXT_DAY = "2024-03-16"

LOAD_MARKS_SQL = "SELECT station, max(date) AS mark FROM hrly_wx GROUP BY station"

PLAN_INCREMENTAL_RANGES_SQL = f"""
WITH {CATALOG},
marks AS (SELECT station, max(date) AS mark FROM hrly_wx GROUP BY station),
plan AS (
    SELECT c.station, COALESCE(CAST(m.mark AS DATE), DATE '2000-01-01') AS start_date, DATE '{RUN_DAY}' AS end_date
    FROM (SELECT DISTINCT station FROM catalog) c LEFT JOIN marks m USING (station)
)
SELECT station, start_date, end_date FROM plan WHERE start_date <= end_date
"""

FETCH_REQUESTS_SQL = f"""
WITH {CATALOG},
marks AS (SELECT station, max(date) AS mark FROM hrly_wx GROUP BY station),
plan AS (
    SELECT c.station, COALESCE(CAST(m.mark AS DATE), DATE '2000-01-01') AS start_date, DATE '{RUN_DAY}' AS end_date
    FROM (SELECT DISTINCT station FROM catalog) c LEFT JOIN marks m USING (station)
)
SELECT p.station,
       'https://www.ncei.noaa.gov/access/services/data/v1?dataset=local-climatological-data&dataTypes='
       || 'HourlyAltimeterSetting&dataTypes=HourlyDewPointTemperature&dataTypes=HourlyDryBulbTemperature'
       || '&dataTypes=HourlyPrecipitation&dataTypes=HourlyPressureChange&dataTypes=HourlyPressureTendency'
       || '&dataTypes=HourlyRelativeHumidity&dataTypes=HourlySeaLevelPressure&dataTypes=HourlyStationPressure'
       || '&dataTypes=HourlyVisibility&dataTypes=HourlyWetBulbTemperature&dataTypes=HourlyWindDirection'
       || '&dataTypes=HourlyWindGustSpeed&dataTypes=HourlyWindSpeed'
       || '&stations=' || p.station || '&startDate=' || strftime(p.start_date, '%Y-%m-%d')
       || '&endDate=' || strftime(p.end_date, '%Y-%m-%d') AS url,
       n.station_name || '_' || strftime(p.start_date, '%Y-%m-%d') || '_' || strftime(p.end_date, '%Y-%m-%d') || '.csv'
           AS file_name
FROM plan p JOIN names n USING (station)
WHERE p.start_date <= p.end_date
"""

NORMALIZE_OBSERVATIONS_SQL = f"""
WITH {CATALOG}, {TIMED}, {best_hourly("hourly")}
{named("best")}
"""

FULL_HISTORY_REBUILD_SQL = f"""
WITH {CATALOG}, {TIMED}, {best_hourly("hourly")}, {settle("best")}
{named("settled")}
"""

APPEND_UNIQUE_HOURLY_SQL = f"""
WITH {CATALOG}, {TIMED}, {best_hourly("hourly")}, {settle("best")},
rebuilt AS ({named("settled")})
SELECT * FROM rebuilt r
WHERE NOT EXISTS (SELECT 1 FROM hrly_wx w
                  WHERE w.station = r.station AND w.station_name = r.station_name AND w.date = r.date)
"""

_INCREMENTAL = f"""
{CATALOG}, {TIMED},
marks AS (SELECT station, max(date) AS mark FROM hrly_wx GROUP BY station),
plan AS (
    SELECT c.station, COALESCE(CAST(CAST(m.mark AS DATE) + 1 AS TIMESTAMP), TIMESTAMP '2000-01-01') AS start_
    FROM (SELECT DISTINCT station FROM catalog) c LEFT JOIN marks m USING (station)
),
src AS (
    SELECT h.* FROM hourly h JOIN plan p ON h.STATION = p.station
    WHERE h.ts >= p.start_ - INTERVAL 1 DAY AND h.hr >= p.start_ AND h.hr < TIMESTAMP '{NEXT_DAY} 00:00:00'
),
{best_hourly("src")}, {settle("best")},
loaded AS ({named("settled")}),
appended AS (
    SELECT * FROM loaded l
    WHERE NOT EXISTS (SELECT 1 FROM hrly_wx w
                      WHERE w.station = l.station AND w.station_name = l.station_name AND w.date = l.date)
)"""

INCREMENTAL_WEATHER_LOAD_SQL = f"""
WITH {_INCREMENTAL}
SELECT * FROM appended
"""

WEATHER_RUN_REPORT_SQL = f"""
WITH {_INCREMENTAL}
SELECT DATE '{RUN_DAY}' AS run_date, station, station_name, min(date) AS min_date, max(date) AS max_date
FROM appended GROUP BY station, station_name
"""


def _backfill(first: str, last: str) -> str:
    return f"""
WITH {CATALOG}, {TIMED},
src AS (SELECT * FROM hourly WHERE day_ BETWEEN DATE '{first}' AND DATE '{last}'),
best AS (
    SELECT STATION AS station, ts AS date_, REPORT_TYPE AS report_type, SOURCE AS source,
           {typed_measures()}
    FROM (SELECT *, row_number() OVER (PARTITION BY STATION, ts ORDER BY
                 CASE WHEN regexp_matches(SOURCE, '^[+-]?[0-9]+$') THEN TRY_CAST(SOURCE AS BIGINT) END
                 DESC NULLS LAST, fetch_id DESC, seq DESC) AS rn_ FROM src)
    WHERE rn_ = 1
)
{named("best")}
"""


WEATHER_BACKFILL_RANGE_SQL = _backfill("2023-01-01", "2024-03-15")
BACKFILL_MONTH_CHUNKS_SQL = _backfill("2023-01-01", "2024-02-29")

SETTLED_HOURS_BY_STATION_SQL = f"""
WITH {CATALOG}, {TIMED},
hours AS (SELECT DISTINCT STATION AS station, hr AS date_ FROM hourly),
{settle("hours")}
SELECT s.station, n.station_name, min(s.date_) AS min_date, max(s.date_) AS max_date, count(*) AS n_hours
FROM settled s JOIN names n USING (station)
GROUP BY s.station, n.station_name
"""

COVERAGE_SUMMARY_SQL = """
SELECT station, station_name, min(date) AS min_date, max(date) AS max_date FROM hrly_wx GROUP BY station, station_name
"""

COMPACT_HOURLY_STORE_SQL = f"SELECT {HOURLY_OUT} FROM hrly_wx"


def _replay_run(prefix: str, facts: str, day: str, cutoff: str) -> str:
    """CTEs of one replayed run: plan from ``facts``, load raw text before ``cutoff``, append."""
    import datetime as _dt

    next_day = (_dt.date.fromisoformat(day) + _dt.timedelta(days=1)).isoformat()
    p = prefix
    return f"""
{p}marks AS (SELECT station, max(date) AS mark FROM {facts} GROUP BY station),
{p}plan AS (
    SELECT c.station, COALESCE(CAST(CAST(m.mark AS DATE) + 1 AS TIMESTAMP), TIMESTAMP '2000-01-01') AS start_
    FROM (SELECT DISTINCT station FROM catalog) c LEFT JOIN {p}marks m USING (station)
),
{p}src AS (
    SELECT h.* FROM hourly h JOIN {p}plan pl ON h.STATION = pl.station
    WHERE h.DATE < '{cutoff}' AND h.ts >= pl.start_ - INTERVAL 1 DAY AND h.hr >= pl.start_
      AND h.hr < TIMESTAMP '{next_day} 00:00:00'
),
{best_hourly(f"{p}src", f"{p}best")}, {settle(f"{p}best", f"{p}settled")},
{p}loaded AS ({named(f"{p}settled")}),
{p}appended AS (
    SELECT * FROM {p}loaded l
    WHERE NOT EXISTS (SELECT 1 FROM {facts} w
                      WHERE w.station = l.station AND w.station_name = l.station_name AND w.date = l.date)
),
{p}facts AS (SELECT {HOURLY_OUT} FROM {facts} UNION ALL SELECT {HOURLY_OUT} FROM {p}appended)"""


def daily_load_replay_sql(days: list[str], cutoff: str = "T10:00:00") -> str:
    """Reference SQL of the replayed daily load: each run day sees the table the previous run left."""
    ctes = [CATALOG, TIMED]
    facts = "hrly_wx"
    for i, day in enumerate(days):
        ctes.append(_replay_run(f"r{i}_", facts, day, f"{day}{cutoff}"))
        facts = f"r{i}_facts"
    body = "\nUNION ALL\n".join(
        f"SELECT {HOURLY_OUT}, DATE '{day}' AS run_date FROM r{i}_appended" for i, day in enumerate(days)
    )
    return "WITH " + ",".join(ctes) + "\n" + body


DAILY_LOAD_REPLAY_SQL = daily_load_replay_sql(
    ["2024-03-10", "2024-03-11", "2024-03-12", "2024-03-13", "2024-03-14", "2024-03-15"]
)
