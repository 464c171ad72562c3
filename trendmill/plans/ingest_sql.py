"""DuckDB reference queries for the ingestion, data quality and merge jobs."""

from trendmill.plans.shared_sql import FINITE_OHLCV, build_query


def _fields(line: str) -> str:
    return f"""CASE WHEN (length({line}) - length(replace({line}, '"', ''))) % 2 = 0 THEN
        [trim(regexp_replace(trim(field, ' '), '^"(.*)"$', '\\1'), ' ')
         FOR field IN regexp_extract_all({line} || ',', '((?:[^,"]|"[^"]*")*),', 1)] END"""


def _text_field_sql(column: str) -> str:
    return f"fields[list_position(header, '{column}')]"


def _numeric_field_sql(column: str) -> str:
    return f"CASE WHEN {_text_field_sql(column)} NOT IN ('', 'null', 'NaN', 'N/A') THEN {_text_field_sql(column)} END"


_VALIDATED_LINES = f"""
file_lines AS (
    SELECT file_id, file_name, unnest(lines) AS line,
        generate_subscripts(lines, 1)::BIGINT AS line_no
    FROM (
        SELECT *,
            string_split_regex(regexp_replace(content, '^\\x{{FEFF}}', ''), '\\r?\\n') AS lines
        FROM bar_files
    )
),
split_lines AS (
    SELECT *, {_fields("line")} AS fields,
        row_number() OVER (PARTITION BY file_id ORDER BY line_no) = 1 AS is_header
    FROM file_lines WHERE trim(line, ' ') <> ''
),
headers AS (
    SELECT file_id, [lower(field) FOR field IN fields] AS header FROM split_lines WHERE is_header
),
checked AS (
    SELECT file_id, file_name, line_no, line,
        left({_text_field_sql("date")}, 10) AS day,
        {_numeric_field_sql("open")} AS open, {_numeric_field_sql("high")} AS high, {_numeric_field_sql("low")} AS low,
        {_numeric_field_sql("close")} AS close, {_numeric_field_sql("volume")} AS volume,
        CASE
            WHEN header IS NULL
              OR NOT list_has_all(header, ['date', 'open', 'high', 'low', 'close', 'volume'])
                THEN 'header'
            WHEN len(fields) IS DISTINCT FROM len(header) THEN 'field_count'
            WHEN NOT regexp_full_match(day, '\\d{{4}}-\\d\\d-\\d\\d') OR day LIKE '0000%'
              OR try_cast(day AS DATE) IS NULL
                THEN 'date'
            WHEN list_bool_or([
                    NOT regexp_full_match(number, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
                    OR NOT coalesce(isfinite(try_cast(number AS DOUBLE)), number IS NULL)
                    FOR number IN [open, high, low, close, volume]])
              OR (volume IS NOT NULL AND try_cast(volume AS BIGINT) IS NULL)
              OR try_cast(volume AS DECIMAL(38, 18)) % 1 <> 0
                THEN 'number'
        END AS reason
    FROM split_lines JOIN headers USING (file_id)
    WHERE NOT is_header
)"""

DOWNLOADED_BARS = f"""{_VALIDATED_LINES},
loaded AS (
    SELECT split_part(file_name, '_', 1) AS symbol, day::DATE AS date, open::DOUBLE AS open,
        high::DOUBLE AS high, low::DOUBLE AS low, close::DOUBLE AS close,
        volume::BIGINT AS volume, file_id
    FROM checked WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY file_id DESC, line_no DESC) = 1
),
bars AS (SELECT symbol, date AS t, open, high, low, close, volume FROM loaded)"""

LATEST_UPDATES = f"""
winners AS (
    SELECT symbol, date, {FINITE_OHLCV}, coalesce(withdrawn, false) AS withdrawn, update_id,
        published_at, count(DISTINCT update_id) OVER (PARTITION BY symbol, date) AS n_versions
    FROM bar_updates
    QUALIFY row_number() OVER (
        PARTITION BY symbol, date ORDER BY published_at DESC, update_id DESC) = 1
)"""

UPDATED_BARS = f"""{LATEST_UPDATES},
history AS (
    SELECT symbol, date, {FINITE_OHLCV} FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY bar_id DESC) = 1
),
merged AS (
    SELECT *, 'stored' AS origin, NULL::BIGINT AS update_id
    FROM history ANTI JOIN winners USING (symbol, date)
    UNION ALL
    SELECT w.symbol, w.date, w.open, w.high, w.low, w.close, w.volume,
        CASE WHEN h.symbol IS NULL THEN 'inserted' ELSE 'updated' END, w.update_id
    FROM winners w LEFT JOIN history h ON h.symbol = w.symbol AND h.date = w.date
    WHERE NOT w.withdrawn
),
bars AS (SELECT symbol, date AS t, open, high, low, close, volume FROM merged)"""

ACCEPTED_BARS = build_query(DOWNLOADED_BARS, "SELECT * FROM loaded")

REJECTED_LINES = build_query(
    _VALIDATED_LINES,
    "SELECT file_id, line_no, file_name, reason, line FROM checked WHERE reason IS NOT NULL",
)

MERGED_BARS = build_query(UPDATED_BARS, "SELECT * FROM merged")

SERIES_QUALITY_COUNTS = build_query(
    f"cleaned AS (SELECT bar_id, symbol, date, {FINITE_OHLCV} FROM daily_bars)",
    """
marked AS (
    SELECT *,
        bar_id = max(bar_id) OVER same_day AS is_current,
        count(*) OVER same_day AS copies,
        count(DISTINCT (open, high, low, close, volume)) OVER same_day AS variants,
        date < lag(date) OVER (PARTITION BY symbol ORDER BY bar_id) AS is_backward
    FROM cleaned
    WINDOW same_day AS (PARTITION BY symbol, date)
)""",
    """
SELECT symbol, count(*) AS n_rows, count(DISTINCT date) AS n_dates,
    count(*) FILTER (is_current AND copies > 1) AS repeated_dates,
    count(*) FILTER (is_current AND variants > 1) AS conflicting_dates,
    count(*) FILTER (is_backward) AS backward_rows,
    count(*) FILTER (is_current AND open + high + low + close + volume IS NULL) AS incomplete_bars,
    count(*) FILTER (is_current AND high < low) AS inverted_bars,
    count(*) FILTER (is_current AND (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0))
        AS nonpositive_bars,
    count(*) FILTER (is_current AND volume = 0) AS zero_volume_bars,
    n_rows = n_dates AS unique_dates
FROM marked GROUP BY symbol""",
)

SYMBOL_PROFILES = build_query(
    """
deliveries AS (
    SELECT 'daily_bars' AS table_name, * EXCLUDE (date), date::TIMESTAMP AS t FROM daily_bars
    UNION ALL
    SELECT 'intraday_bars', * EXCLUDE (ts), ts FROM intraday_bars
)""",
    f"""
bars AS (
    SELECT table_name, symbol, t::DATE AS day, {FINITE_OHLCV},
        count(*) OVER (PARTITION BY table_name, symbol) AS n_rows
    FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY table_name, symbol, t ORDER BY bar_id DESC) = 1
)""",
    """
SELECT table_name, symbol, n_rows, count(*) AS n_bars, count(DISTINCT day) AS n_dates,
    min(day) AS first_date, max(day) AS last_date, count(open) AS n_open, count(high) AS n_high,
    count(low) AS n_low, count(close) AS n_close, count(volume) AS n_volume
FROM bars GROUP BY ALL""",
)
