"""DuckDB reference SQL for the queries in :mod:`claimsift.queries.deliveries`."""

from claimsift.schema import CLAIM_COLUMNS

_REQUIRED_HEADERS = [column.header for column in CLAIM_COLUMNS if column.required]
_RAW_COLUMNS = ", ".join(
    f"fields[list_position(names, '{column.header}')] AS {column.name}"
    for column in CLAIM_COLUMNS
)
_TYPED_COLUMNS = ", ".join(
    f"CAST({'service_day' if column.data_type == 'date' else column.name} AS {column.data_type})"
    f" AS {column.name}"
    for column in CLAIM_COLUMNS
)

_LINES_CTE = rf"""
split AS (
    SELECT *, [
        CASE WHEN f LIKE ',"%' THEN replace(f[3:-2], '""', '"') ELSE f[2:] END
        FOR f IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^,]*)')
    ] AS parts
    FROM claim_csv
), headers AS (
    SELECT file_name, parts AS names FROM split WHERE line_no = 1
), data_lines AS (
    SELECT split.*, names, [
        CASE WHEN f NOT IN ('', 'NA', 'N/A', 'NULL', 'None', 'NaN') THEN f END FOR f IN parts
    ] AS fields
    FROM split JOIN headers USING (file_name)
    WHERE line_no > 1 AND line_text <> ''
), texts AS (
    SELECT *, {_RAW_COLUMNS} FROM data_lines
), dated AS (
    SELECT *, CAST(CASE
        WHEN date_of_service SIMILAR TO '\d{{4}}-\d\d-\d\d'
            THEN try_strptime(date_of_service, '%Y-%m-%d')
        WHEN date_of_service SIMILAR TO '\d\d?/\d\d?/\d{{4}}'
            THEN try_strptime(date_of_service, '%m/%d/%Y')
    END AS DATE) AS service_day
    FROM texts
), judged AS (
    SELECT *, CASE
        WHEN NOT list_has_all(names, {_REQUIRED_HEADERS}) THEN 'missing_column'
        WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN claim_id IS NULL THEN 'missing_id'
        WHEN service_day IS NULL THEN 'bad_date'
        WHEN billed_amount NOT SIMILAR TO '-?\d+(\.\d+)?'
            OR allowed_amount NOT SIMILAR TO '-?\d+(\.\d+)?'
            OR paid_amount NOT SIMILAR TO '-?\d+(\.\d+)?'
            OR units NOT SIMILAR TO '-?\d{{1,9}}'
            OR patient_age NOT SIMILAR TO '-?\d{{1,9}}' THEN 'bad_number'
    END AS reject_reason
    FROM dated
)"""

INGEST_CLAIMS_CSV = f"""
WITH {_LINES_CTE}
SELECT line_id, {_TYPED_COLUMNS} FROM judged WHERE reject_reason IS NULL
"""

QUARANTINE_CSV_LINES = f"""
WITH {_LINES_CTE}
SELECT line_id, file_name, line_no, line_text, reject_reason
FROM judged WHERE reject_reason IS NOT NULL
"""

CHECK_CSV_HEADERS = f"""
WITH {_LINES_CTE}
SELECT file_name,
    CAST(len(names) AS INT) AS n_columns,
    coalesce(array_to_string([n FOR n IN {_REQUIRED_HEADERS} IF NOT list_contains(names, n)], '|'), '')
        AS missing_columns,
    coalesce(array_to_string([n FOR n IN names IF NOT list_contains({_REQUIRED_HEADERS}, n)], '|'), '')
        AS extra_columns,
    (SELECT count(*) FROM data_lines d WHERE d.file_name = headers.file_name) AS n_data_lines,
    CAST(list_has_all(names, {_REQUIRED_HEADERS}) AS INT) AS is_usable
FROM headers
"""

INFER_CSV_SCHEMA = rf"""
WITH {_LINES_CTE}, cells AS (
    SELECT unnest(names) AS column_name, unnest(fields) AS cell
    FROM data_lines WHERE len(fields) = len(names)
)
SELECT column_name,
    count(cells.column_name) - count(cell) AS n_missing,
    count(*) FILTER (cell SIMILAR TO '-?\d+') AS n_whole,
    count(*) FILTER (cell SIMILAR TO '-?\d+\.\d+') AS n_decimal,
    count(cell) - n_whole - n_decimal AS n_text,
    CASE WHEN n_text > 0 THEN 'string' WHEN n_decimal + n_missing > 0 THEN 'double'
        ELSE 'bigint' END AS inferred_type
FROM (SELECT DISTINCT unnest(names) AS column_name FROM headers)
LEFT JOIN cells USING (column_name) GROUP BY column_name
"""

PARSE_SERVICE_DATE = f"""
WITH {_LINES_CTE}
SELECT line_id,
    d.date_of_service AS date_text,
    CASE WHEN date_text IS NULL THEN 'missing' WHEN service_day IS NULL THEN 'invalid'
        WHEN date_text LIKE '%-%' THEN 'iso' ELSE 'month_first' END AS date_status,
    service_day AS date_of_service
FROM dated d WHERE len(fields) = len(names)
"""

FILE_LINE_COUNTS = f"""
WITH {_LINES_CTE}
SELECT file_name,
    count(line_id) - count(reject_reason) AS n_accepted, count(reject_reason) AS n_rejected
FROM headers LEFT JOIN judged USING (file_name) GROUP BY file_name
"""
