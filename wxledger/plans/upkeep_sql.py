"""DuckDB reference SQL for the upkeep jobs, over views named after the stored tables."""

from __future__ import annotations

from wxledger.plans.sql_fragments import CATALOG, HOURLY_OUT, TIMED, best_hourly, named
from wxledger.schemas import HOURLY_COLUMNS

MERGE_RENAMED_STATIONS_SQL = f"""
WITH {CATALOG},
ranked AS (
    SELECT w.*, n.station_name AS listed, row_number() OVER (
        PARTITION BY w.station, w.date ORDER BY coalesce(w.station_name = n.station_name, false) DESC, w.station_name) AS place
    FROM hrly_wx w LEFT JOIN names n USING (station)
)
SELECT {HOURLY_OUT.replace("station_name,", "coalesce(listed, station_name) AS station_name,", 1)} FROM ranked WHERE place = 1
"""

MISSING_HOUR_ROWS_SQL = f"""
WITH {CATALOG}, {TIMED}, {best_hourly("hourly")},
found AS ({named("best")}),
spans AS (SELECT station, min(date) AS first_, max(date) AS last_ FROM hrly_wx GROUP BY station)
SELECT {HOURLY_OUT} FROM found f JOIN spans USING (station)
WHERE date BETWEEN first_ AND last_ AND NOT EXISTS (SELECT 1 FROM hrly_wx w WHERE w.station = f.station AND w.date = f.date)
"""

_SAID = [c for c in HOURLY_COLUMNS if c not in ("station", "station_name", "date")]

REVISED_HOURS_SQL = f"""
WITH {CATALOG}, {TIMED}, {best_hourly("hourly")},
found AS ({named("best")})
SELECT {", ".join(f"{'f' if c in _SAID else 'w'}.{c}" for c in HOURLY_COLUMNS)}
FROM hrly_wx w JOIN found f ON f.station = w.station AND f.date = w.date
WHERE (w.source IS NULL OR f.source >= w.source) AND ({" OR ".join(f"f.{c} IS DISTINCT FROM w.{c}" for c in _SAID)})
"""
