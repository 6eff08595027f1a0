"""DuckDB reference query for the ``base_data`` job."""

from tierscope.sql_parts import LEVELS, percentage, whole_number

_SUMS = ", ".join(
    f"coalesce(sum({whole_number(name, 12)}), 0)::BIGINT AS {name}"
    for name in ("population", "housing_units", "land_area_m2")
)

DERIVED_BASE_DATA_SQL = f"""
WITH blocks AS (
    SELECT * REPLACE (left(geoid, digits) AS geoid) FROM base_blocks, {LEVELS} WHERE digits < 15
), surveys AS (
    SELECT geo_level, left(geoid, digits) AS geoid, {whole_number("population", 12)} AS weight,
           if(median_income = '250,000+', 250000, {whole_number("median_income", 12)}) AS income,
           {percentage("poverty_rate")} AS rate
    FROM base_block_groups, {LEVELS} WHERE digits < 15
), sizes AS (
    SELECT geo_level, geoid, count(digits) AS blocks, {_SUMS}
    FROM (FROM blocks UNION ALL BY NAME SELECT geo_level, geoid FROM surveys) GROUP BY ALL
), upper_halves AS (
    SELECT * FROM surveys WHERE weight > 0 AND income IS NOT NULL
    QUALIFY 2 * sum(weight) OVER (PARTITION BY geo_level, geoid ORDER BY income)
        >= sum(weight) OVER (PARTITION BY geo_level, geoid)
), medians AS (
    SELECT geo_level, geoid, min(income) AS median_income FROM upper_halves GROUP BY ALL
), rates AS (
    SELECT geo_level, geoid, sum(rate * weight) / sum(weight) AS poverty_rate
    FROM surveys WHERE weight > 0 AND rate IS NOT NULL GROUP BY ALL
)
SELECT * FROM sizes LEFT JOIN medians USING (geo_level, geoid) LEFT JOIN rates USING (geo_level, geoid)
"""
