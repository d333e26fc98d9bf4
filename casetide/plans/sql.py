"""DuckDB SQL fragments shared by the ``*_SQL`` statements of several queries."""

from collections.abc import Sequence

from casetide.definitions import (
    FEED_HEADERS,
    MEASURE_LABELS,
    MEASURES,
    STATISTIC_COLUMNS,
)

MEASURE_TOTALS = ", ".join(
    f"coalesce(sum(number) FILTER (report_type = '{label}'), 0)::BIGINT AS {measure}"
    for measure, label in MEASURE_LABELS.items()
)
WEEK_START = "date_trunc('week', report_date)::DATE"
EVENT_TIME_SECONDS = "((report_date - DATE '1970-01-01')::BIGINT * 86400 - 7200)"

REPORTS_CTE = """reports AS (
    SELECT * REPLACE (
        coalesce(municipality, '') AS municipality, coalesce(province, '') AS province
    )
    FROM case_reports
)"""

DAILY_CTES = f"""{REPORTS_CTE}, daily AS (
    SELECT municipality, report_date, coalesce(min(nullif(province, '')), '') AS province, {MEASURE_TOTALS}
    FROM reports GROUP BY municipality, report_date
)"""

CALENDAR_CTES = f"""{DAILY_CTES}, calendar AS (
    SELECT municipality,
           unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE
               AS report_date
    FROM daily GROUP BY municipality
), filled AS (
    SELECT municipality, report_date, daily.cases IS NOT NULL AS reported,
           coalesce(daily.cases, 0) AS cases
    FROM calendar LEFT JOIN daily USING (municipality, report_date)
)"""

WEEKLY_CTES = f"""{REPORTS_CTE}, weekly AS (
    SELECT municipality, {WEEK_START} AS week_start, {MEASURE_TOTALS} FROM reports GROUP BY ALL
)"""

REGISTERED_CTE = """registered AS (
    SELECT m.* REPLACE (population::BIGINT AS population),
           report_date, report_type, number, received_at
    FROM case_reports JOIN municipalities m USING (municipality_code) WHERE population > 0
)"""

WEEKLY_INCIDENCE_CTES = f"""{REGISTERED_CTE}, weekly AS (
    SELECT municipality_code, municipality, province, population, {WEEK_START} AS week_start, {MEASURE_TOTALS}
    FROM registered GROUP BY ALL
)"""

EXPORTS_CTE = f"""exports AS (
    SELECT left(date_text, 10)::DATE + 1 AS report_date, left(date_text, 10)::DATE AS chart_date,
           coalesce(municipality, '') AS municipality, coalesce(province, '') AS province,
           {", ".join(f"{column}::BIGINT AS {column}" for column in STATISTIC_COLUMNS)}
    FROM stats_exports
)"""


def mean(column: str) -> str:
    """Return an aggregate expression for the truncated mean."""
    return f"trunc(sum({column}) / count(*))::BIGINT"


def stddev(column: str) -> str:
    """Return an aggregate expression for the truncated population standard deviation."""
    variance_numerator = (
        f"count(*) * sum({column}::HUGEINT * {column}) - sum({column}) * sum({column})"
    )
    return f"floor(sqrt(({variance_numerator}) // (count(*) * count(*))))::BIGINT"


def explode_into_windows(table: str) -> str:
    """Return a subquery that explodes each row into the seven windows containing its ``report_date``."""
    return f"(SELECT *, report_date + ahead::INT AS window_date FROM {table}, range(7) t(ahead))"


def windows(
    daily_table: str = "daily",
    keys: str = "municipality",
    measures: Sequence[str] = MEASURES,
    carried: Sequence[str] = (),
) -> str:
    """Return a query that computes window statistics from a table of daily counts."""
    agg_exprs = [
        f"arg_max({column}, report_date) AS {column}" for column in carried
    ] + [
        f"arg_max(d.{name}, report_date) AS {name}, {mean(f'd.{name}')} AS {name}_avg, "
        f"{stddev(f'd.{name}')} AS {name}_stddev"
        for name in measures
    ]
    return f"""
    SELECT {keys}, window_date, count(*) AS n_days, max(report_date) AS date, {", ".join(agg_exprs)}
    FROM {explode_into_windows(daily_table)} d GROUP BY {keys}, window_date"""


def published_date(date_column: str) -> str:
    """Return an expression that formats a date as it appears in the published CSV files."""
    return f"strftime({date_column} - INTERVAL 2 HOUR, '%Y-%m-%dT%H:%M:%S.000Z')"


def profile_query(table: str) -> str:
    """Return a query for the data type, row count, null count and min/max of each column."""
    return f"""
    SELECT name AS column_name, unnest(value) FROM (
        UNPIVOT (
            SELECT struct_pack(
                kind := CASE typeof(min(COLUMNS(*))) WHEN 'VARCHAR' THEN 'text'
                             WHEN 'DATE' THEN 'date' ELSE 'integer' END,
                n_rows := count(*), n_nulls := count(*) - count(COLUMNS(*)),
                min_value := min(COLUMNS(*))::TEXT, max_value := max(COLUMNS(*))::TEXT
            ) AS "\\0"
            FROM {table}
        ) ON COLUMNS(*)
    )"""


def validated_lines_ctes(deliveries_table: str = "feed_files") -> str:
    """Return CTEs ``files`` (with a ``readable`` flag) and ``checked`` (lines with a reject ``reason``)."""

    def split_csv_line(line: str) -> str:
        return f"""[
            if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ]"""

    def is_valid_count(column: str) -> str:
        return (
            f"({column} = '' OR regexp_full_match({column}, '[+-]?[0-9]+') "
            f"AND try_cast({column} AS INT) IS NOT NULL)"
        )

    header_line = "regexp_replace(lines[1], '^' || chr(65279), '')"
    field_exprs = ", ".join(
        f"cells[list_position(header, '{header}')] AS {name}"
        for name, header in FEED_HEADERS.items()
    )
    return f"""files AS (
        SELECT *, coalesce(list_has_all(header, {list(FEED_HEADERS.values())}), false) AS readable
        FROM (
            SELECT file_id, lines, {split_csv_line(header_line)} AS header
            FROM (
                SELECT file_id, regexp_split_to_array(csv_text, '\\r?\\n') AS lines
                FROM {deliveries_table}
            )
        )
    ), data_lines AS (
        SELECT *, {split_csv_line("line")} AS cells
        FROM (
            SELECT file_id, header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM files WHERE readable
        )
        WHERE line_no > 1 AND line <> ''
    ), checked AS (
        SELECT *, CASE
            WHEN len(cells) <> len(header) THEN 'cells'
            WHEN NOT regexp_full_match(report_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                OR try_cast(report_date AS DATE) IS NULL THEN 'date'
            WHEN report_type NOT IN {tuple(MEASURE_LABELS.values())} THEN 'type'
            WHEN NOT {is_valid_count("number")} THEN 'number'
            WHEN NOT {is_valid_count("number_cumulative")} THEN 'cumulative'
        END AS reason
        FROM (SELECT *, {field_exprs} FROM data_lines)
    )"""
