"""DuckDB SQL reference queries for :mod:`tallymill.plans.ingest`."""

from tallymill.sources.schemas import ORDER_FILE_SCHEMA, STRING

# Split each archived CSV line into unquoted ``fields``; empty fields become null. The lists ``as_int``,
# ``as_bigint``, ``as_double`` and ``as_date`` hold the fields cast to that type, or null if unparseable.
PARSED_LINES_CTE = r"""
split_lines AS (
    SELECT *, line_no > 1 AND trim(line, ' ') <> '' AS is_record,
           list_transform(
               CASE WHEN starts_with(path, 'orders/')
                    THEN regexp_extract_all(';' || line, ';((?:"(?:[^"]|"")*)?[^;]*)', 1)
                    ELSE regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*)?[^,]*)', 1) END,
               lambda f: nullif(CASE WHEN starts_with(f, '"')
                                     THEN replace(regexp_replace(f, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
                                     ELSE f END, '')) AS fields
    FROM csv_lines
),
parsed_lines AS (
    SELECT *, fields AS as_string,
           [if(regexp_full_match(f, '[+-]?[0-9]+'), try_cast(f AS INT), NULL) FOR f IN fields] AS as_int,
           [if(regexp_full_match(f, '[+-]?[0-9]+'), try_cast(f AS BIGINT), NULL) FOR f IN fields] AS as_bigint,
           [if(regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(try_cast(f AS DOUBLE)), try_cast(f AS DOUBLE), NULL) FOR f IN fields] AS as_double,
           [if(regexp_full_match(f, '\d{4}-\d\d-\d\d'), try_cast(f AS DATE), NULL) FOR f IN fields] AS as_date
    FROM split_lines
)"""

_NUMERIC_FIELDS_PARSEABLE = " AND ".join(
    f"(fields[{position}] IS NULL OR as_{field.dataType.simpleString()}[{position}] IS NOT NULL)"
    for position, field in enumerate(ORDER_FILE_SCHEMA, 1)
    if field.dataType != STRING
)
_TYPED_ORDER_FIELDS = ", ".join(
    f"as_{field.dataType.simpleString()}[{position}] AS {field.name}"
    for position, field in enumerate(ORDER_FILE_SCHEMA, 1)
)

# Order file lines, with each record's validation result in ``verdict``.
VALIDATED_ORDER_LINES_CTE = f"""{PARSED_LINES_CTE},
judged AS (
    SELECT *, CASE WHEN NOT is_record THEN NULL
                   WHEN len(fields) <> 25 THEN 'wrong_field_count'
                   WHEN {_NUMERIC_FIELDS_PARSEABLE} THEN 'valid'
                   ELSE 'bad_number' END AS verdict
    FROM parsed_lines WHERE starts_with(path, 'orders/')
)"""

VALID_ORDER_RECORDS = f"""
WITH {VALIDATED_ORDER_LINES_CTE}
SELECT path, line_no, {_TYPED_ORDER_FIELDS} FROM judged WHERE verdict = 'valid'
"""

QUARANTINED_ORDER_LINES = f"""
WITH {VALIDATED_ORDER_LINES_CTE}
SELECT path, line_no, line, verdict AS reason FROM judged WHERE verdict <> 'valid'
"""

ORDER_FILE_ERRORS = f"""
WITH {VALIDATED_ORDER_LINES_CTE},
files AS (
    SELECT path, any_value(fields) FILTER (line_no = 1) AS header, count(verdict) AS records,
           count(*) FILTER (verdict = 'wrong_field_count') AS wrong_field_count,
           count(*) FILTER (verdict = 'bad_number') AS bad_numbers,
           count(*) FILTER (verdict = 'valid') AS valid_records
    FROM judged GROUP BY path
)
SELECT path,
       [p::INT FOR p IN range(1, 26) IF lower(header[p]) IS DISTINCT FROM {ORDER_FILE_SCHEMA.names}[p]] AS header_mismatches,
       records, wrong_field_count, bad_numbers, valid_records
FROM files
"""

EXPORTED_ORDERS = "SELECT {}, chunk FROM order_lines".format(
    ", ".join(
        f"nullif({f.name}, '') AS {f.name}" if f.dataType == STRING else f.name
        for f in ORDER_FILE_SCHEMA
    )
)

POINT_RECORDS = f"""
WITH {PARSED_LINES_CTE}
SELECT path, line_no, as_double[1] AS a, as_double[2] AS b, fields[3] AS label
FROM parsed_lines WHERE starts_with(path, 'points/') AND is_record
"""

WEATHER_SCHEMA = f"""
WITH {PARSED_LINES_CTE},
weather AS (SELECT * FROM parsed_lines WHERE starts_with(path, 'weather/')),
header AS (
    SELECT generate_subscripts(fields, 1) AS position, coalesce(unnest(fields), '') AS name
    FROM (SELECT fields FROM weather WHERE line_no = 1 ORDER BY path LIMIT 1)
),
cells AS (
    SELECT generate_subscripts(fields, 1) AS position, unnest(fields) AS text, unnest(as_int) AS as_int,
           unnest(as_bigint) AS as_bigint, unnest(as_double) AS as_double, unnest(as_date) AS as_date
    FROM weather WHERE is_record
)
SELECT position::INT AS position, name,
       CASE count(text) WHEN 0 THEN 'string'
                        WHEN count(as_int) THEN 'int'
                        WHEN count(as_bigint) THEN 'bigint'
                        WHEN count(as_double) THEN 'double'
                        WHEN count(as_date) THEN 'date'
                        WHEN count(*) FILTER (lower(text) IN ('true', 'false')) THEN 'boolean'
                        ELSE 'string' END AS data_type,
       (SELECT count(*) FROM weather WHERE is_record) - count(text) AS null_values
FROM header LEFT JOIN cells USING (position)
GROUP BY position, name
"""
