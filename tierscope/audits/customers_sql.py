"""DuckDB reference queries for the jobs in ``customers``."""

from tierscope.sql_parts import (
    CUSTOMERS,
    great_circle_distance_sql,
    valid_coordinates_sql,
)

_VALID_POINT = valid_coordinates_sql("point_latitude", "point_longitude")
_DISTANCE_TO_POINT = great_circle_distance_sql(
    "latitude", "longitude", "point_latitude", "point_longitude"
)

INVALID_CUSTOMER_ROWS_SQL = f"""
SELECT customer_id, latitude, longitude, geoid,
       customer_id IS NULL OR trim(customer_id, ' ') = '' AS no_id,
       geoid IS NULL OR NOT regexp_full_match(geoid, '[0-9]{{15}}') AS bad_geoid,
       NOT bad_geoid AND b.geoid IS NULL AS unknown_block,
       NOT {valid_coordinates_sql()} AS bad_position
FROM customer_locations LEFT JOIN base_blocks b USING (geoid)
WHERE customer_flag = 'True' AND (no_id OR bad_geoid OR unknown_block OR bad_position)
"""

DUPLICATE_IDS_SQL = f"""
SELECT customer_id, count(*) AS customer_rows, count(DISTINCT [latitude, longitude, geoid]) AS distinct_rows,
       count(DISTINCT geoid) AS distinct_geoids, count(DISTINCT left(geoid, 2)) AS distinct_states
FROM {CUSTOMERS} GROUP BY ALL HAVING count(*) > 1
"""

GEOID_REPAIRS_SQL = rf"""
WITH mangled AS (
    SELECT geoid AS raw_geoid, regexp_replace(trim(geoid, ' '), '\.0$', '') AS bare, count(*) AS customers
    FROM {CUSTOMERS} WHERE NOT regexp_full_match(geoid, '[0-9]{{15}}') GROUP BY ALL
)
SELECT raw_geoid, b.geoid AS repaired_geoid, customers
FROM mangled LEFT JOIN base_blocks b
  ON b.geoid = CASE WHEN regexp_full_match(bare, '[0-9]{{14}}') THEN '0' || bare ELSE bare END
"""

MISPLACED_CUSTOMERS_SQL = f"""
SELECT customer_id, c.geoid, latitude, longitude, {_DISTANCE_TO_POINT} AS distance_m
FROM {CUSTOMERS} c JOIN base_blocks b ON b.geoid = left(c.geoid, 15)
WHERE {valid_coordinates_sql()} AND {_VALID_POINT} AND distance_m > 10000
"""

NEAREST_BLOCKS_SQL = f"""
WITH unplaced AS (
    SELECT * FROM {CUSTOMERS} c
    WHERE {valid_coordinates_sql()} AND NOT EXISTS (SELECT 1 FROM base_blocks b WHERE b.geoid = left(c.geoid, 15))
), nearest AS (
    SELECT latitude, longitude, geoid AS assigned_geoid, {_DISTANCE_TO_POINT} AS distance_m
    FROM (SELECT DISTINCT latitude, longitude FROM unplaced), (SELECT * FROM base_blocks WHERE {_VALID_POINT})
    WHERE distance_m <= 5000
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY distance_m::DECIMAL(18, 6), geoid) = 1
)
SELECT customer_id, geoid, latitude, longitude, assigned_geoid, distance_m
FROM unplaced LEFT JOIN nearest USING (latitude, longitude)
"""
