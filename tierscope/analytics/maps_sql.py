"""DuckDB reference queries for the ``maps`` jobs."""

from tierscope.sql_parts import (
    OVERALL_COUNTS,
    TIERED_CUSTOMERS,
    great_circle_distance_sql,
    valid_coordinates_sql,
)

_LOCATED = f"(SELECT * FROM {TIERED_CUSTOMERS} WHERE {valid_coordinates_sql()})"

MAP_GRID_SQL = f"""
SELECT cells_per_degree,
       floor(latitude::DECIMAL(28, 25) * cells_per_degree)::INT AS cell_y,
       floor(longitude::DECIMAL(28, 25) * cells_per_degree)::INT AS cell_x, {OVERALL_COUNTS}
FROM {_LOCATED} c, unnest([1, 10, 100]) AS grids (cells_per_degree) GROUP BY ALL
"""

GAP_REGIONS_SQL = f"""
WITH RECURSIVE gaps AS (
    SELECT cell_y, cell_x, bronze_customers FROM ({MAP_GRID_SQL})
    WHERE cells_per_degree = 100 AND 2 * bronze_customers > total_customers
), links AS (
    SELECT [a.cell_y, a.cell_x] AS cell, [b.cell_y, b.cell_x] AS beside
    FROM gaps a JOIN gaps b ON abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
), reached (cell, origin) AS (
    SELECT cell, cell FROM links GROUP BY cell HAVING cell = min(beside)
    UNION
    SELECT beside, origin FROM reached JOIN links USING (cell)
), regions AS (SELECT cell, min(origin) AS region FROM reached GROUP BY cell)
SELECT cell_y, cell_x, region[1] AS region_y, region[2] AS region_x,
       count(*) OVER (PARTITION BY region) AS region_cells,
       (sum(bronze_customers) OVER (PARTITION BY region))::BIGINT AS region_bronze
FROM gaps JOIN regions ON cell = [cell_y, cell_x]
"""

DISTANCE_TO_GOLD_SQL = f"""
WITH places AS (SELECT DISTINCT tier, latitude, longitude, latitude::DOUBLE AS north FROM {_LOCATED}),
nearest AS (
    SELECT b.latitude, b.longitude, min({great_circle_distance_sql("b.north", "b.longitude", "g.north", "g.longitude")}) AS distance_m
    FROM places b JOIN places g ON g.north BETWEEN b.north - 0.01 AND b.north + 0.01
    WHERE b.tier = 'Bronze' AND g.tier = 'Gold' GROUP BY ALL HAVING distance_m <= 1000
)
SELECT customer_id, latitude, longitude, distance_m
FROM {_LOCATED} LEFT JOIN nearest USING (latitude, longitude) WHERE tier = 'Bronze'
"""
