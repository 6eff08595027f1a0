"""DuckDB reference queries for the ``equity`` jobs."""

from tierscope.sql_parts import TIERED_CUSTOMERS, percentage, report, whole_number

_TRACTS = f"({report('base_tracts', 11, 'b.*')})"

TRACT_RATES_SQL = f"""
SELECT geoid, total_customers,
       bronze_customers / nullif(total_customers, 0) AS bronze_share,
       gold_customers / nullif(total_customers, 0) AS gold_share,
       (SELECT avg((tier = 'Gold')::INT) FROM {TIERED_CUSTOMERS} c WHERE left(c.geoid, 5) = left(t.geoid, 5))
           AS county_gold_share,
       (SELECT avg((tier = 'Gold')::INT) FROM {TIERED_CUSTOMERS} c WHERE left(c.geoid, 2) = left(t.geoid, 2))
           AS state_gold_share,
       1000 * total_customers / nullif({whole_number("population")}, 0) AS customers_per_1000
FROM {_TRACTS} t
"""

LEAST_COVERED_TRACTS_SQL = f"""
SELECT left(geoid, 2) AS state_fips,
       (row_number() OVER (PARTITION BY state_fips ORDER BY bronze_customers DESC, total_customers, geoid))::INT
           AS place,
       geoid, geo_name, bronze_customers, total_customers
FROM {_TRACTS} WHERE bronze_customers > 0 QUALIFY place <= 10
"""

INCOME_DECILES_SQL = f"""
WITH counted AS (SELECT *, {whole_number("median_income")} AS income FROM ({report("base_block_groups", 12, "b.*")})),
ranked AS (
    SELECT *, CASE WHEN income IS NOT NULL
                   THEN 1 + 10 * (rank() OVER (ORDER BY income NULLS LAST) - 1) // count(income) OVER () END AS decile
    FROM counted
)
SELECT decile::INT AS income_decile, count(*) AS block_groups, sum(total_customers)::BIGINT AS total_customers,
       sum(bronze_customers)::BIGINT AS bronze_customers, sum(silver_customers)::BIGINT AS silver_customers,
       sum(gold_customers)::BIGINT AS gold_customers
FROM ranked GROUP BY ALL
"""

POVERTY_CORRELATION_SQL = f"""
WITH observed AS (
    SELECT left(geoid, 2) AS state_fips, {percentage("poverty_rate")} AS x, bronze_customers / total_customers AS y
    FROM {_TRACTS} WHERE total_customers > 0
), fitted AS (
    SELECT state_fips, count(*) AS tracts, corr(y, x) AS correlation, regr_slope(y, x) AS slope,
           count(*) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 AS defined
    FROM observed WHERE x IS NOT NULL GROUP BY ALL
)
SELECT state_fips, tracts, if(defined, correlation, NULL) AS correlation, if(defined, slope, NULL) AS slope FROM fitted
"""

RESIDENTS_BY_COVERAGE_SQL = f"""
SELECT left(geoid, 2) AS state_fips, urban_flag,
       CASE WHEN total_customers = 0 THEN 'no_customers' WHEN bronze_customers = total_customers THEN 'none'
            WHEN bronze_customers = 0 THEN 'full' ELSE 'partial' END AS coverage,
       count(*) AS blocks,
       coalesce(sum({whole_number("population")}), 0)::BIGINT AS population,
       coalesce(sum({whole_number("housing_units")}), 0)::BIGINT AS housing_units
FROM ({report("base_blocks", 15, "b.*")}) GROUP BY ALL
"""
