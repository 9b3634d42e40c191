"""DuckDB reference SQL for the meter jobs, over views named after the stored tables."""

_LANDED = r"""
landed AS (
    SELECT *, CASE WHEN regexp_matches(file_name, '^[0-9]{8}\.csv$')
                    AND day(CAST(try_strptime(substr(file_name, 1, 8), '%Y%m%d') AS DATE)) = 1
                   THEN CAST(try_strptime(substr(file_name, 1, 8), '%Y%m%d') AS DATE) END AS month
    FROM landed_files
)"""

_TYPED = _LANDED + r""",
typed AS (
    SELECT r.path, r.line_no, r.meter_id, l.month,
           CASE WHEN regexp_matches(r.usage_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                THEN CAST(try_strptime(r.usage_date, '%m/%d/%Y') AS DATE) END AS usage_date,
           r.start_time, r.end_time,
           CASE WHEN regexp_matches(r.kwh, '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(r.kwh AS DOUBLE) END AS kwh,
           r.read_kind, r.flow
    FROM meter_reads r JOIN landed l USING (path)
    WHERE l.month IS NOT NULL
)"""

LATEST_LANDED_MONTH_SQL = f"""
WITH {_LANDED}
SELECT meter_id, max(month) AS latest_month FROM landed GROUP BY meter_id
"""

MONTH_PLAN_SQL = f"""
WITH {_LANDED},
latest AS (SELECT meter_id, max(month) AS latest_month FROM landed GROUP BY meter_id),
bounds AS (
    SELECT meter_id, greatest(DATE '2023-02-01',
                              coalesce(CAST(latest_month + INTERVAL 1 MONTH AS DATE), DATE '2023-02-01')) AS first_,
           DATE '2024-02-01' AS last_
    FROM latest
),
months AS (
    SELECT meter_id, CAST(unnest(generate_series(first_, last_, INTERVAL 1 MONTH)) AS DATE) AS start_date
    FROM bounds WHERE first_ <= last_
)
SELECT meter_id, start_date, last_day(start_date) AS end_date FROM months
"""

METER_INTERVAL_LANDING_SQL = f"""
WITH {_TYPED}
SELECT * FROM typed
"""

METER_READ_VALIDATION_SQL = f"""
WITH {_LANDED},
checked AS (
    SELECT r.path, r.line_no,
           CASE WHEN regexp_matches(r.usage_date, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$')
                THEN CAST(try_strptime(r.usage_date, '%m/%d/%Y') AS DATE) END AS d, l.month, r.kwh
    FROM meter_reads r JOIN landed l USING (path) WHERE l.month IS NOT NULL
)
SELECT path, line_no, reason FROM (
    SELECT path, line_no, CASE
        WHEN d IS NULL THEN 'bad_date'
        WHEN date_trunc('month', d) <> month THEN 'outside_month'
        WHEN kwh IS NULL OR trim(kwh) = '' THEN 'missing_kwh'
        WHEN NOT regexp_matches(kwh, '^-?[0-9]+(\\.[0-9]+)?$') THEN 'bad_kwh'
        WHEN CAST(kwh AS DOUBLE) < 0 THEN 'negative_kwh' END AS reason
    FROM checked)
WHERE reason IS NOT NULL
"""

METER_GAP_REPORT_SQL = f"""
WITH {_LANDED},
files AS (SELECT meter_id, path, month FROM landed WHERE month IS NOT NULL),
counts AS (SELECT path, count(*) AS n FROM meter_reads GROUP BY path),
per_month AS (
    SELECT f.meter_id, f.month, sum(coalesce(c.n, 0)) AS n FROM files f LEFT JOIN counts c USING (path)
    GROUP BY f.meter_id, f.month
),
spans AS (SELECT meter_id, min(month) AS lo, max(month) AS hi FROM files GROUP BY meter_id),
months AS (SELECT meter_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans),
rows_ AS (
    SELECT m.meter_id, m.month, p.n,
           CAST(day(last_day(m.month)) * 96
                + CASE month(m.month) WHEN 3 THEN -4 WHEN 11 THEN 4 ELSE 0 END AS BIGINT) AS expected
    FROM months m LEFT JOIN per_month p USING (meter_id, month)
)
SELECT meter_id, month,
       CASE WHEN n IS NULL THEN 'missing_file' ELSE 'incomplete' END AS kind,
       CAST(coalesce(n, 0) AS BIGINT) AS n_intervals, expected
FROM rows_ WHERE n IS NULL OR n < expected
"""

_HOURLY = f"""
WITH {_TYPED},
station AS (
    SELECT station FROM hrly_wx GROUP BY station ORDER BY count(*) DESC, station LIMIT 1
),
weather AS (
    SELECT date AS hour, arg_min(hourlydrybulbtemperature, station_name) AS drybulb
    FROM hrly_wx WHERE station = (SELECT station FROM station) GROUP BY date
),
energy AS (
    SELECT meter_id, CAST(usage_date AS TIMESTAMP) + to_hours(CAST(substr(start_time, 1, 2) AS INTEGER)) AS hour,
           sum(kwh) AS kwh
    FROM typed WHERE kwh IS NOT NULL AND usage_date IS NOT NULL
    GROUP BY 1, 2
),
joined AS (SELECT e.meter_id, e.hour, e.kwh, w.drybulb FROM energy e JOIN weather w USING (hour))"""

METER_WEATHER_HOURLY_SQL = f"""
{_HOURLY}
SELECT * FROM joined
"""

USAGE_TEMPERATURE_FIT_SQL = f"""
{_HOURLY}
SELECT meter_id,
       CASE WHEN count(DISTINCT drybulb) >= 2 THEN regr_intercept(kwh, drybulb) END AS intercept,
       CASE WHEN count(DISTINCT drybulb) >= 2 THEN regr_slope(kwh, drybulb) END AS slope,
       count(*) AS n_hours,
       CASE WHEN count(DISTINCT drybulb) >= 2 THEN regr_r2(kwh, drybulb) END AS r2
FROM joined GROUP BY meter_id
"""

MONTH_USAGE_SQL = f"""
WITH {_TYPED},
checked AS (
    SELECT *, usage_date IS NOT NULL AND date_trunc('month', usage_date) = month AND kwh IS NOT NULL AND kwh >= 0 AS good
    FROM typed
)
SELECT meter_id, month,
       coalesce(sum(kwh) FILTER (good AND (flow IS NULL OR flow = 'Consumption')), 0) AS drawn_kwh,
       coalesce(sum(kwh) FILTER (good AND flow = 'Surplus Generation'), 0) AS returned_kwh,
       count(*) FILTER (good) AS n_intervals,
       count(*) FILTER (good AND read_kind = 'E') AS n_estimated,
       count(*) FILTER (NOT good) AS n_rejected
FROM checked GROUP BY meter_id, month
"""

METER_WEATHER_OVERLAP_SQL = f"""
WITH {_TYPED},
weather AS (
    SELECT station, station_name, date, hourlydrybulbtemperature AS drybulb, 0 AS age FROM hrly_wx
    UNION ALL SELECT station, station_name, date, hourlydrybulbtemperature, 1 FROM hrly_wx_history
),
chosen AS (
    SELECT station FROM weather WHERE date_trunc('month', date) IN (SELECT month FROM landed WHERE month IS NOT NULL)
    GROUP BY station ORDER BY count(DISTINCT date) DESC, station LIMIT 1
),
hours AS (
    SELECT station, date AS hour, drybulb,
           row_number() OVER (PARTITION BY date ORDER BY age, station_name) AS place
    FROM weather WHERE station = (SELECT station FROM chosen)
),
energy AS (
    SELECT meter_id, CAST(usage_date AS TIMESTAMP) + to_hours(CAST(substr(start_time, 1, 2) AS INTEGER)) AS hour, sum(kwh) AS kwh
    FROM typed
    WHERE kwh IS NOT NULL AND usage_date IS NOT NULL AND regexp_matches(start_time, '^([01][0-9]|2[0-3]):[0-5][0-9]$')
    GROUP BY 1, 2
)
SELECT meter_id, hour, station, kwh, drybulb FROM energy JOIN hours USING (hour) WHERE place = 1
"""
