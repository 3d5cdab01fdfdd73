"""DuckDB SQL equivalents of the lake queries."""

from presslake.plans.common_sql import (
    ARTICLES_CTE,
    CLEANED_CTE,
    CURATED_COLUMNS,
    EXPLORED_CTE,
    RAW_CTE,
)

_LATEST = """latest AS (
    SELECT * FROM landing_files QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY last_modified DESC) = 1)"""

_RUN_KEY = "'ingest_' || file_name || '_' || strftime(last_modified, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS run_key"

# Assumes every quote in a file either opens or closes a field, or is escaped by doubling.
_RECORDS = rf"""{_LATEST},
files AS (
    SELECT file_name, content, regexp_matches(file_name, 'True\.csv$')::INT AS label,
        regexp_replace(try(decode(content)), '^\x{{FEFF}}', '') AS body,
        (length(body) - length(replace(body, '"', ''))) % 2 = 1 AS is_cut_off
    FROM latest WHERE regexp_matches(file_name, '(^|/)(Fake|True)\.csv$')),
split_files AS (
    SELECT *, list_transform(
        regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+'),
        lambda line: list_transform(
            regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
            lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), ''))) AS lines
    FROM files),
judged AS (
    SELECT *, CASE
        WHEN content IS NULL THEN 'unreadable' WHEN body IS NULL THEN 'invalid_utf8'
        WHEN is_cut_off THEN 'ends_inside_quote' WHEN len(lines) = 0 THEN 'empty'
        WHEN list_sort(lines[1]) IS DISTINCT FROM ['date', 'subject', 'text', 'title'] THEN 'wrong_header'
    END AS reason FROM split_files),
all_records AS (
    SELECT file_name, label, lines[1] AS header, unnest(lines[2:]) AS fields FROM judged WHERE reason IS NULL),
records AS (
    SELECT file_name, label,
        fields[list_position(header, 'title')] AS title, fields[list_position(header, 'text')] AS text,
        fields[list_position(header, 'subject')] AS subject, fields[list_position(header, 'date')] AS date
    FROM all_records WHERE len(fields) = 4)"""

LANDING_NEW_FILES = f"""WITH {_LATEST}
SELECT file_name, last_modified, file_size, etag, {_RUN_KEY} FROM latest ANTI JOIN processed_files USING (file_name)"""

LANDING_WATCH_STREAM = f"""
SELECT file_name, last_modified, file_size, {_RUN_KEY} FROM landing_files ANTI JOIN processed_files USING (file_name)
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY last_modified) = 1"""

BRONZE_INGEST = f"""WITH {_LATEST}
SELECT file_name AS original_name, file_name AS bronze_name, octet_length(content) AS file_size,
    sha256(content) AS sha256
FROM latest WHERE content IS NOT NULL"""

BRONZE_READ_ARTICLES = f"WITH {_RECORDS} SELECT * FROM records"

BRONZE_SET_ASIDE = f"""WITH {_RECORDS}
SELECT file_name, label, 'rejected_file' AS outcome, reason, 1::BIGINT AS occurrences
FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, label, 'malformed_record', 'wrong_field_count', count(*)
FROM all_records WHERE len(fields) <> 4 GROUP BY ALL"""

SILVER_BUILD = f"WITH {ARTICLES_CTE} SELECT article_id, {CURATED_COLUMNS} FROM articles"

SILVER_STREAM = f"WITH {ARTICLES_CTE} SELECT {CURATED_COLUMNS} FROM articles"

SILVER_MERGE_LANDED = f"""WITH {RAW_CTE}, {_RECORDS},
distinct_rows AS (
    SELECT title, text, subject, date, label, bool_and(article_id IS NULL) AS inserted
    FROM (FROM raw UNION ALL BY NAME FROM records) GROUP BY ALL),
{CLEANED_CTE}
SELECT {CURATED_COLUMNS}, inserted FROM articles"""

GOLD_PUBLISH = f"""WITH {ARTICLES_CTE}
SELECT label, year, count(*) AS records, coalesce(sum(length(text)), 0)::BIGINT AS text_chars,
    coalesce(sum(length(title)), 0)::BIGINT AS title_chars
FROM articles GROUP BY ALL"""

GOLD_SQL_QUERY = (
    f"WITH {ARTICLES_CTE} SELECT label, count(*) AS count FROM articles GROUP BY label"
)

LAKE_REFRESH = f"""WITH {_RECORDS},
distinct_rows AS (SELECT DISTINCT * EXCLUDE (file_name) FROM records),
{CLEANED_CTE}
SELECT {CURATED_COLUMNS} FROM articles"""

PROCESSED_CSV_EXPORT = f"""WITH {EXPLORED_CTE}
SELECT label, article_id, nullif(title, '') AS title, nullif(text, '') AS text, nullif(subject, '') AS subject,
    day AS date, text_length, title_length, strftime(day, '%Y') AS year, strftime(day, '%B') AS month,
    strftime(day, '%Y-%m') AS year_month, word_count
FROM explored"""
