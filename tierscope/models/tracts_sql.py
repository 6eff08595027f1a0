"""What the regression job of ``tracts`` returns, as a DuckDB statement.

Unlike the job, it needs income and poverty to vary independently of each other.
"""

from tierscope.sql_parts import percentage, report, whole_number

EXPECTED_GOLD_SHARE_SQL = f"""
WITH observed AS (
    SELECT geoid, total_customers AS w, gold_customers / total_customers AS y,
           ln(nullif({whole_number("median_income")}, 0)) AS income, {percentage("poverty_rate")} AS poverty
    FROM ({report("base_tracts", 11, "b.*")}) WHERE total_customers > 0 AND income IS NOT NULL AND poverty IS NOT NULL
), centred AS (
    SELECT *, income - sum(w * income) OVER () / sum(w) OVER () AS a,
           poverty - sum(w * poverty) OVER () / sum(w) OVER () AS b
    FROM observed
), moments AS (
    SELECT sum(w * y) / sum(w) AS mean, sum(w * a * a) AS aa, sum(w * a * b) AS ab, sum(w * b * b) AS bb,
           sum(w * a * y) AS ya, sum(w * b * y) AS yb
    FROM centred
)
SELECT geoid, w AS total_customers, y AS gold_share,
       mean + (a * (bb * ya - ab * yb) + b * (aa * yb - ab * ya)) / (aa * bb - ab * ab) AS expected_share
FROM centred, moments
"""
