"""DuckDB reference queries for the ``deliveries`` jobs."""

from tierscope.sql_parts import PRODUCT_COLUMNS, report, tiered_customers_sql

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_PRODUCT_COLUMN_NAMES = PRODUCT_COLUMNS.split(", ")
_TEXT_NAMES = _PRODUCT_COLUMN_NAMES[:3]
_INTEGER_NAMES = _PRODUCT_COLUMN_NAMES[3:]

_SPLIT_LINES = f"""(
    SELECT *, regexp_full_match(line_text, '(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*') AS well_quoted,
           [nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)] AS fields
    FROM csv_lines
)"""

_DATA_LINES = f"""(
    SELECT d.*, h.fields AS names, [lower(name) FOR name IN h.fields] AS lower_names
    FROM {_SPLIT_LINES} d JOIN {_SPLIT_LINES} h USING (folder, file_name)
    WHERE h.line_no = 1 AND d.line_no > 1 AND d.line_text <> ''
)"""

PRODUCT_HEADERS_SQL = f"""
WITH files AS (
    SELECT folder, file_name,
           any_value(line_text) FILTER (line_no = 1) AS header_text,
           any_value(fields) FILTER (line_no = 1 AND line_text <> '' AND well_quoted) AS names,
           count(*) FILTER (line_no > 1 AND line_text <> '') AS data_lines
    FROM {_SPLIT_LINES} WHERE file_name GLOB 'product_*.csv' GROUP BY ALL
), checked AS (
    SELECT *, CASE WHEN names IS NULL THEN 'unreadable'
                   WHEN len([n FOR n IN names IF n IS NULL OR NOT list_contains({_PRODUCT_COLUMN_NAMES}, n)]) > 0 THEN 'unknown_column'
                   WHEN len(names) <> 7 OR len(list_distinct(names)) <> 7 THEN 'incomplete' END AS fault
    FROM files
)
SELECT folder, file_name, header_text,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN names = first(names) OVER (PARTITION BY folder, fault ORDER BY file_name) THEN 'ok'
            ELSE 'other_order' END AS header_status,
       data_lines
FROM checked
"""

_TYPED_VALUES = ", ".join(
    [f"fields[list_position(names, '{name}')] AS {name}" for name in _TEXT_NAMES]
    + [
        f"try_cast(fields[list_position(names, '{name}')] AS INTEGER) AS {name}"
        for name in _INTEGER_NAMES
    ]
)

CHECKED_PRODUCT_LINES_SQL = f"""
SELECT folder, file_name, line_no, line_text,
       CASE WHEN well_quoted AND len(fields) = 7 THEN
           [names[i] FOR i IN range(1, 8) IF list_contains({_INTEGER_NAMES}, names[i]) AND fields[i] IS NOT NULL
               AND NOT (regexp_full_match(fields[i], '[+-]?[0-9]+') AND try_cast(fields[i] AS INTEGER) IS NOT NULL)][1]
       END AS bad_column,
       CASE WHEN NOT well_quoted OR len(fields) <> 7 THEN 'shape'
            WHEN bad_column IS NOT NULL THEN 'not_integer' END AS reason,
       {_TYPED_VALUES}
FROM {_DATA_LINES} JOIN ({PRODUCT_HEADERS_SQL}) USING (folder, file_name)
WHERE header_status IN ('ok', 'other_order')
"""

BAD_PRODUCT_LINES_SQL = f"""
SELECT folder, file_name, line_no, reason, bad_column, line_text
FROM ({CHECKED_PRODUCT_LINES_SQL}) WHERE reason IS NOT NULL
"""

ACCEPTED_PRODUCTS_SQL = f"""
SELECT folder, {PRODUCT_COLUMNS} FROM ({CHECKED_PRODUCT_LINES_SQL})
WHERE folder NOT IN (SELECT folder FROM ({PRODUCT_HEADERS_SQL}) WHERE header_status <> 'ok')
  AND folder NOT IN (SELECT folder FROM ({BAD_PRODUCT_LINES_SQL}))
"""

DELIVERED_CUSTOMERS_SQL = f"""
SELECT folder, fields[list_position(lower_names, 'customer_id')] AS customer_id,
       try_cast(fields[list_position(lower_names, 'latitude')] AS FLOAT) AS latitude,
       try_cast(fields[list_position(lower_names, 'longitude')] AS FLOAT) AS longitude,
       fields[list_position(lower_names, 'geoid')] AS geoid
FROM {_DATA_LINES} WHERE file_name = 'c6.csv' AND fields[list_position(lower_names, 'customer_flag')] = 'True'
"""

DELIVERED_BASE_FACTS_SQL = f"""
SELECT folder, file_name[:-13] AS geo_level, fields[list_position(lower_names, 'geoid')] AS geoid,
       names[i] AS column_name, fields[i] AS column_value
FROM (SELECT *, unnest(range(1, len(names) + 1)) AS i FROM {_DATA_LINES} WHERE ends_with(file_name, 'BaseData.csv'))
WHERE i <> list_position(lower_names, 'geoid')
"""

DELIVERY_COUNTY_REPORT_SQL = f"""
WITH delivered_customers AS (SELECT * FROM ({DELIVERED_CUSTOMERS_SQL}) WHERE customer_id IS NOT NULL),
     delivered_products AS (SELECT * FROM ({CHECKED_PRODUCT_LINES_SQL}) WHERE reason IS NULL)
{report("base_counties", 5, rows=tiered_customers_sql("delivered_customers", "delivered_products"))}
"""
