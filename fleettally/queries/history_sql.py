"""DuckDB reference SQL for the CSV history queries."""

from fleettally.queries.responses_sql import DECIMAL_PATTERN


def clean_cell(cell_expr: str) -> str:
    """Return SQL that strips a cell's padding, list brackets and quotes; null if empty or 'nan'."""
    unbracketed = rf"regexp_replace(trim({cell_expr}, ' '), '(?s)^\[(.*)\]$', '\1')"
    return rf"nullif(nullif(regexp_replace({unbracketed}, '(?s)^''(.*)''$', '\1'), ''), 'nan')"


def figure(cell_expr: str) -> str:
    """Return SQL that parses a cleaned cell as a finite double, or null if it is not one."""
    number = f"try_cast({cell_expr} AS DOUBLE)"
    is_decimal = f"regexp_full_match({cell_expr}, '{DECIMAL_PATTERN}')"
    return f"CASE WHEN {is_decimal} AND isfinite({number}) THEN {number} END"


def _build_cells_cte(is_date_header: str) -> str:
    return rf"""
WITH files AS (
    SELECT file_id, list_transform(
        list_filter(regexp_extract_all(csv_text || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1),
            lambda line: line <> ''),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell))) AS lines
    FROM history_files
), headers AS (
    SELECT file_id, unnest(lines[1]) AS column_name, generate_subscripts(lines[1], 1) AS col_no
    FROM files
), data_lines AS (
    SELECT file_id, unnest(lines[2:]) AS line, generate_subscripts(lines[2:], 1) AS row_no
    FROM files
), cleaned AS (
    SELECT file_id, row_no::INT AS row_no, col_no::INT AS col_no, column_name,
        {clean_cell("line[col_no]")} AS cell
    FROM data_lines JOIN headers USING (file_id)
), first_cells AS (
    FROM cleaned QUALIFY col_no = min(col_no) OVER (PARTITION BY file_id, column_name)
), dates AS (
    SELECT file_id, row_no, try_strptime(cell, '%m/%d/%Y')::DATE AS run_date FROM first_cells
    WHERE ({is_date_header}) AND year(run_date) >= 1
        AND regexp_full_match(cell, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
), cells AS (
    SELECT cleaned.*, {figure("cell")} AS figure, run_date
    FROM cleaned LEFT JOIN dates USING (file_id, row_no)
), figures AS (
    SELECT file_id, column_name, run_date, figure FROM cells
    WHERE run_date IS NOT NULL AND figure IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY file_id, column_name, run_date ORDER BY row_no DESC, col_no DESC) = 1
)"""


_WITH_CELLS = _build_cells_cte("column_name = 'report_date'")

HISTORY_IMPORT_SQL = f"{_WITH_CELLS} FROM cells"

HISTORY_SHEET_CELLS_SQL = f"""{_WITH_CELLS}, grid AS (
    SELECT file_id, 1 AS sheet_row, col_no::INT AS sheet_col, column_name AS cell FROM headers
    UNION ALL SELECT file_id,
        1 + dense_rank() OVER (PARTITION BY file_id ORDER BY run_date NULLS LAST, row_no),
        col_no, coalesce(cell, '')
    FROM cells
)
SELECT file_id, sheet_row::INT AS sheet_row, sheet_col,
    concat(CASE WHEN sheet_col > 702 THEN chr(65 + (sheet_col - 703) // 676) END,
        CASE WHEN sheet_col > 26 THEN chr(65 + (sheet_col - 27) // 26 % 26) END,
        chr(65 + (sheet_col - 1) % 26), sheet_row) AS address,
    cell
FROM grid
"""

HISTORY_LATEST_RUNS_SQL = f"""{_WITH_CELLS}
SELECT file_id,
    row_number() OVER (PARTITION BY file_id ORDER BY run_date DESC, row_no DESC)::INT AS recency,
    row_no, run_date,
    max(figure) FILTER (column_name = 'total_customers') AS total_customers,
    max(figure) FILTER (column_name = 'server_clusters') AS server_clusters,
    max(figure) FILTER (column_name = 'optional_clusters') AS optional_clusters
FROM cells SEMI JOIN first_cells USING (file_id, row_no, col_no)
WHERE run_date IS NOT NULL GROUP BY file_id, row_no, run_date QUALIFY recency <= 5
"""

HISTORY_WEEKLY_GROWTH_SQL = f"""{_WITH_CELLS}
SELECT now.*, earlier.figure AS previous_figure, now.figure - earlier.figure AS growth,
    100 * growth / nullif(earlier.figure, 0) AS growth_pct
FROM figures now LEFT JOIN figures earlier ON earlier.file_id = now.file_id
    AND earlier.column_name = now.column_name AND earlier.run_date = now.run_date - 7
"""

ADOPTION_TREND_FORECAST_SQL = f"""{_WITH_CELLS}, placed AS (
    SELECT *, (run_date - max(run_date) OVER (PARTITION BY file_id, column_name)) / 7 AS x
    FROM figures
), fitted AS (
    SELECT file_id, column_name, count(*) AS date_count, max(run_date) AS last_date,
        regr_slope(figure, x) AS slope, regr_intercept(figure, x) + 4 * slope AS ahead
    FROM placed GROUP BY file_id, column_name HAVING count(*) >= 3
)
SELECT * EXCLUDE (slope, ahead), if(abs(slope) < 1e-9, 0, slope) AS weekly_slope,
    if(abs(ahead) < 1e-9, 0, ahead) AS forecast
FROM fitted
"""

_DATE_HEADER_PREDICATE = """column_name = 'report_date' OR column_name = 'Date'
    AND file_id NOT IN (SELECT file_id FROM headers WHERE column_name = 'report_date')"""

ALL_SITES_DATASOURCE_SQL = f"""{_build_cells_cte(_DATE_HEADER_PREDICATE)}
SELECT f.run_date, f.column_name, count(*) AS site_count, sum(f.figure) AS total,
    avg(f.figure) AS mean_value, count(earlier.figure) AS matched_sites,
    sum(f.figure) FILTER (earlier.figure IS NOT NULL) / nullif(sum(earlier.figure), 0)
        AS growth_ratio
FROM figures f LEFT JOIN figures earlier ON earlier.file_id = f.file_id
    AND earlier.column_name = f.column_name AND earlier.run_date = f.run_date - 7
GROUP BY f.run_date, f.column_name
"""
