"""Expressions and common table expressions from which the queries' DuckDB checks are built."""

_WHITESPACE_PATTERN = r"[\s\p{Z}\x{0B}\x{85}]"
_CSV_FIELD_PATTERN = '((?:"(?:[^"]|"")*")?(?:[^",][^,]*)?)'
_QUOTED_FIELD_PATTERN = '(?s)^"((?:[^"]|"")*)"(.*)'


def trimmed(text: str, space: str = _WHITESPACE_PATTERN) -> str:
    """Text without white space at its ends."""
    return f"regexp_replace({text}, '^{space}+|{space}+$', '', 'g')"


def parse_decimal(text: str) -> str:
    """A decimal number as a double, else null."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DOUBLE) END"


def parse_integer(text: str, data_type: str = "INTEGER") -> str:
    """Signed digits as an integer, else null."""
    is_digits = rf"regexp_full_match({text}, '[+-]?\d+')"
    return f"CASE WHEN {is_digits} THEN try_cast({text} AS {data_type}) END"


def is_probability(number: str = "pred_prob_ge_4") -> str:
    """From 0 to 1. DuckDB may settle a range by Parquet statistics, which know nothing of NaN."""
    return f"({number} BETWEEN 0 AND 1 AND isfinite({number}))"


def key(area: str = "area", year: str = "year", month: str = "month") -> str:
    """A row key."""
    padding = f"if(length({month}::VARCHAR) = 1, '0', '')"
    return f"({area} || '#' || {year} || '#' || {padding} || {month})"


def format_half_up(number: str) -> str:
    """Two decimals; an exact tie, which is an odd number of eighths, is nudged away from zero."""
    nudge = f"if(isfinite({number}) AND abs({number} * 8) % 2 = 1, sign({number}) / 1000, 0)"
    return format_half_even(f"({number} + {nudge})")


def format_half_even(number: str) -> str:
    """Two decimals, with exact ties going to the even digit."""
    return f"if(isnan({number}), 'NaN', printf('%.2f', {number}))"


def cell_text(cell: str, blank: str = "09|0A|0B|0C|0D|20|85|A0") -> str:
    """A cell without the `blank` bytes at its ends; bytes beyond ASCII come out escaped."""
    pattern = f"^(?:{blank})*((?:..)*?)(?:{blank})*$"
    return f"unhex(regexp_extract(hex({cell}), '{pattern}', 1))::VARCHAR"


def decode_declared_count(cell: str) -> str:
    """A cell's first eight bytes as an integer."""
    binary = f"unhex(hex({cell})[:16])::BIT::BIGINT"
    return f"CASE WHEN {cell} IS NULL THEN 0 WHEN octet_length({cell}) >= 8 THEN {binary} END"


def _decode_declared_number(cell: str) -> str:
    text = cell_text(cell)
    return f"if(coalesce({text}, '') = '', 0, coalesce({parse_decimal(text)}, 'NaN'::DOUBLE))"


def _decode_lenient(cell: str, data_type: str, width: int) -> str:
    text = cell_text(cell, "[01].|20")
    if data_type == "DOUBLE":
        parsed = (
            f"if({text} = 'NaN', 'NaN'::DOUBLE, coalesce({parse_decimal(text)}, 0))"
        )
    else:
        whole = f"trunc(least(greatest(coalesce({parse_decimal(text)}, 0), -1e30), 1e30))::HUGEINT"
        limit = 2 ** (8 * width - 1)
        clamped = f"least(greatest({whole}, -{limit}), {limit - 1})::{data_type}"
        parsed = f"coalesce({parse_integer(text, data_type)}, {clamped})"
    return f"if(octet_length({cell}) = {width}, {cell}::BIT::{data_type}, {parsed})"


def unpivot_measures(rows: str) -> str:
    """The non-null measures of keyed rows, each as a cell with its `value` as a double."""
    return f"""
    SELECT rowkey, 's:' || measure AS cell_name, value
    FROM (SELECT rowkey, COLUMNS('count|mag|ge_4')::DOUBLE FROM {rows})
    UNPIVOT (value FOR measure IN ({MEASURES}))"""


def quakes(reports: str = "quake_reports") -> str:
    """The standing quakes among some reports."""
    return f"""
    SELECT * FROM (
        SELECT * FROM {reports}
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY report_id DESC) = 1
    )
    WHERE status IS DISTINCT FROM 'deleted'
      AND area IS NOT NULL AND event_time IS NOT NULL AND NOT isnan(mag)"""


STATE = "split_part(area, '-', 1)"
MEASURES = "quake_count, max_mag, label_quake_ge_4, pred_prob_ge_4"
CONTIGUOUS_STATES = "(SELECT state FROM us_states WHERE contiguous)"

CLEAN_CTE = f"""clean AS (
    SELECT * FROM (
        SELECT * REPLACE ({parse_decimal(trimmed("max_mag"))} AS max_mag) FROM area_months
    )
    WHERE COLUMNS(*) IS NOT NULL
)"""

GRID_CTE = f"""{CLEAN_CTE},
grid AS (
    SELECT area, year::INTEGER AS year, unnest(range(1, 13))::INTEGER AS month,
           0::BIGINT AS quake_count, 0::DOUBLE AS max_mag, 0 AS label_quake_ge_4
    FROM (
        SELECT area, unnest(range((SELECT max(year) FROM clean) + 1, 2041)) AS year
        FROM (SELECT DISTINCT area FROM clean)
    )
)"""

PANEL_CTE = f"""{CLEAN_CTE},
panel AS (
    SELECT area, year, month, make_date(year, month, 1) AS first_day,
           max(quake_count) AS quake_count, max(max_mag) AS max_mag,
           max(label_quake_ge_4) AS label_quake_ge_4
    FROM clean
    WHERE year BETWEEN 1900 AND 2040 AND month BETWEEN 1 AND 12
    GROUP BY area, year, month
)"""

MONTHLY_ROLLUP_CTE = f"""rolled_up AS (
    SELECT area, year(event_time)::INTEGER AS year, month(event_time)::INTEGER AS month,
           count(*) AS quake_count, max(mag) AS max_mag,
           (max(mag) >= 4)::INTEGER AS label_quake_ge_4
    FROM ({quakes()})
    GROUP BY ALL
)"""

SERVING_CTE = f"""serving AS (
    SELECT *, {key()} AS rowkey
    FROM (SELECT DISTINCT * FROM scored_months)
    WHERE area IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
    QUALIFY count(*) OVER (PARTITION BY area, year, month) = 1
)"""

FORECAST_CTE = f"""{SERVING_CTE},
forecast AS (
    SELECT rowkey, area, year, month, pred_prob_ge_4 AS p
    FROM serving
    WHERE year > 2020 AND {is_probability()}
)"""

VALIDATED_REQUESTS_CTE = f"""trimmed AS (
    SELECT * REPLACE (
        upper({trimmed("area")}) AS area, {trimmed("year")} AS year, {trimmed("month")} AS month
    )
    FROM search_requests
),
screened AS (
    SELECT *, CASE
        WHEN '' IN (coalesce(area, ''), coalesce(year, ''), coalesce(month, '')) THEN 'incomplete'
        WHEN {STATE} NOT IN {CONTIGUOUS_STATES} THEN 'invalid_state'
    END AS refusal
    FROM trimmed
),
checked AS (
    SELECT *,
           coalesce(refusal, if(year BETWEEN 1900 AND 2040 AND month BETWEEN 1 AND 12,
                                'valid', 'invalid_period')) AS status,
           CASE WHEN status = 'valid' THEN {key()} END AS rowkey
    FROM (
        SELECT * REPLACE (
            nullif(area, '') AS area, {parse_integer("year")} AS year, {parse_integer("month")} AS month
        )
        FROM screened
    )
),
valid AS (SELECT * FROM checked WHERE status = 'valid')"""

RAW_ROWS_CTE = """raw_rows AS (
    SELECT rowkey,
           arg_max(cell_value, seq) FILTER (cell_name = 's:quake_count') AS count_cell,
           arg_max(cell_value, seq) FILTER (cell_name = 's:max_mag') AS mag_cell,
           arg_max(cell_value, seq) FILTER (cell_name = 's:label_quake_ge_4') AS label_cell,
           arg_max(cell_value, seq) FILTER (cell_name = 's:pred_prob_ge_4') AS prob_cell
    FROM serving_cells
    GROUP BY rowkey
)"""

DECLARED = f"""declared AS (
    SELECT rowkey,
           {decode_declared_count("count_cell")} AS quake_count,
           {_decode_declared_number("mag_cell")} AS max_mag,
           {_decode_declared_number("label_cell")} AS label_quake_ge_4,
           {_decode_declared_number("prob_cell")} AS pred_prob_ge_4
    FROM raw_rows
)"""

LENIENT = f"""lenient AS (
    SELECT rowkey,
           {_decode_lenient("count_cell", "BIGINT", 8)} AS quake_count,
           {_decode_lenient("mag_cell", "DOUBLE", 8)} AS max_mag,
           {_decode_lenient("label_cell", "INTEGER", 4)} AS label_quake_ge_4,
           {_decode_lenient("prob_cell", "DOUBLE", 8)} AS pred_prob_ge_4
    FROM raw_rows
)"""

PARSED_LINES_CTE = rf"""split_lines AS (
    SELECT line_id, CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{7}}') THEN [
        if(raw[1] = '"',
           replace(regexp_extract(raw, '{_QUOTED_FIELD_PATTERN}', 1), '""', '"')
               || regexp_extract(raw, '{_QUOTED_FIELD_PATTERN}', 2),
           raw)
        FOR raw IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)
    ] END AS f
    FROM feed_lines
    WHERE line <> '' AND NOT starts_with(line, 'time,')
),
parsed_lines AS (
    SELECT line_id, nullif(f[6], '') AS quake_id,
           CASE WHEN regexp_full_match(f[1], '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{{3}}Z')
                THEN try_strptime(f[1], '%Y-%m-%dT%H:%M:%S.%gZ') END AS event_time,
           {parse_decimal("trim(f[2], ' ')")} AS latitude,
           {parse_decimal("trim(f[3], ' ')")} AS longitude,
           {parse_decimal("trim(f[4], ' ')")} AS depth_km,
           {parse_decimal("trim(f[5], ' ')")} AS mag,
           nullif(f[7], '') AS place, nullif(f[8], '') AS status,
           CASE WHEN f IS NULL THEN 'malformed' WHEN quake_id IS NULL THEN 'no_id'
                WHEN event_time IS NULL THEN 'bad_time' WHEN mag IS NULL THEN 'bad_mag'
           END AS problem
    FROM split_lines
),
downloaded AS (
    SELECT *, count(*) OVER (PARTITION BY quake_id) AS times_seen
    FROM parsed_lines
    WHERE problem IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY quake_id)
)"""
