"""DuckDB reference SQL for the catalog jobs, over views named after the stored tables."""

from wxledger.plans.sql_fragments import CATALOG

PARSE_STATION_LIST_SQL = f"""
WITH {CATALOG}
SELECT awsmsc, wban, name, station, list_id, line_no FROM catalog
"""

SELECT_STATIONS_SQL = f"""
WITH {CATALOG}
SELECT awsmsc, wban, name, station, list_id, line_no FROM catalog WHERE regexp_matches(name, 'HOUSTON')
"""

STATION_NAME_LOOKUP_SQL = f"""
WITH {CATALOG}
SELECT o.station, n.station_name
FROM (SELECT DISTINCT STATION AS station FROM obs_raw) o JOIN names n USING (station)
"""

DUPLICATE_STATION_IDS_SQL = f"""
WITH {CATALOG}
SELECT station, count(*) AS n_lines, arg_min(name, (list_id, line_no)) AS first_name,
       count(DISTINCT name) AS n_names
FROM catalog GROUP BY station HAVING count(*) >= 2
"""
