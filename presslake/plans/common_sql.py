"""SQL fragments shared by the DuckDB queries. Each input table is exposed as a view of the same name."""


def rounded_ratio_sql(numerator: str, denominator: str, digits: int = 2) -> str:
    """Build SQL for the ratio of two integers, rounded half away from zero, or null if the denominator is 0."""
    return f"(round(({numerator}) * {10**digits}::DOUBLE / nullif({denominator}, 0)) / {10**digits})"


def percentage_sql(part: str, total: str = "count(*)", digits: int = 2) -> str:
    """Build SQL for `part` as a rounded percentage of `total`."""
    return rounded_ratio_sql(f"100 * ({part})", total, digits)


def mean(column: str, digits: int = 0) -> str:
    """Build SQL for the rounded mean of an integer column."""
    return rounded_ratio_sql(f"sum({column})", f"count({column})", digits)


FAKE_COUNT = "count(*) FILTER (label = 0)"
REAL_COUNT = "count(*) FILTER (label = 1)"
CLASS_COUNTS = f"{FAKE_COUNT} AS fake_count, {REAL_COUNT} AS real_count"

PARSED_DAY = r"""CASE
    WHEN regexp_full_match(trim(date, ' '), '[A-Za-z]+ \d\d?, \d{4}')
        THEN try_strptime(date, ['%b %d, %Y', '%B %d, %Y'])
    WHEN regexp_full_match(trim(date, ' '), '\d{4}-\d\d?-\d\d?') THEN try_strptime(date, '%Y-%m-%d')
    WHEN regexp_full_match(trim(date, ' '), '\d\d?/\d\d?/\d{4}') THEN try_strptime(date, ['%d/%m/%Y', '%m/%d/%Y'])
    WHEN regexp_full_match(trim(date, ' '), '\d\d?-\d\d?-\d{4}') THEN try_strptime(date, '%m-%d-%Y')
    WHEN regexp_full_match(trim(date, ' '), '\d\d?-[A-Za-z]{3}-\d\d')
        THEN try_strptime(regexp_replace(trim(date, ' '), '(\d\d)$', '20\1'), '%d-%b-%Y')
END::DATE"""

WORD_PATTERN = r"'[^\p{Z}\t-\r\x{85}]+'"
TOKEN_PATTERN = r"'[\p{L}\p{N}_]+'"

RAW_CTE = "raw AS (SELECT *, 0 AS label FROM fake_articles UNION ALL SELECT *, 1 FROM true_articles)"

EXPLORED_CTE = f"""{RAW_CTE}, explored AS (
    SELECT *, {PARSED_DAY} AS day,
        coalesce(length(text), 0)::INT AS text_length,
        coalesce(length(title), 0)::INT AS title_length,
        coalesce(len(regexp_extract_all(text, {WORD_PATTERN})), 0)::INT AS word_count
    FROM raw)"""

CURATED_COLUMNS = "title, text, subject, date, label, month, year, year_month, text_length, title_length"

# Cleans the rows of a table named `distinct_rows`.
CLEANED_CTE = f"""articles AS (
    SELECT dated.* EXCLUDE (day) REPLACE (coalesce(names.subject, dated.subject) AS subject, day::TIMESTAMP AS date),
        strftime(day, '%m') AS month, strftime(day, '%Y') AS year, strftime(day, '%Y-%m') AS year_month,
        length(text)::INT AS text_length, length(title)::INT AS title_length
    FROM (SELECT *, {PARSED_DAY} AS day FROM distinct_rows) dated
    LEFT JOIN subject_map names ON dated.subject = names.raw_subject)"""

ARTICLES_CTE = f"""{RAW_CTE},
distinct_rows AS (SELECT min(article_id) AS article_id, title, text, subject, date, label FROM raw GROUP BY ALL),
{CLEANED_CTE}"""
