"""DuckDB reference SQL for the exact exploration queries."""

from presslake.plans.common_sql import (
    CLASS_COUNTS,
    EXPLORED_CTE,
    FAKE_COUNT,
    RAW_CTE,
    REAL_COUNT,
    TOKEN_PATTERN,
    percentage_sql,
)

_MEASURES = f"""{EXPLORED_CTE}, measures AS (
    SELECT label, measure, value
    FROM explored UNPIVOT (value FOR measure IN (text_length, title_length, word_count)))"""

_VALUES = f"""{RAW_CTE}, cells AS (
    SELECT column_name, value FROM (SELECT * REPLACE (if(label = 0, 'fake', 'real') AS label) FROM raw)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (title, text, subject, date, label))),
ranked AS (
    SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INT AS place,
        value, count(*) AS occurrences
    FROM cells WHERE value IS NOT NULL GROUP BY column_name, value)"""

_VARIABLES = ("label", "text_length", "title_length", "word_count")

MEASURE_VALUES = f"WITH {_MEASURES} SELECT * FROM measures"

WORD_COUNTS = f"""WITH {RAW_CTE}
SELECT label, word, count(*) AS occurrences
FROM (SELECT label, unnest(regexp_extract_all(lower(text), {TOKEN_PATTERN})) AS word FROM raw)
ANTI JOIN stop_words USING (word)
WHERE regexp_full_match(word, '[a-z]{{3,}}') GROUP BY ALL"""

MISSING_VALUES = f"""WITH {_VALUES}
SELECT column_name, count(*) - count(value) AS missing_count,
    {percentage_sql("count(*) - count(value)")} AS missing_percentage,
    row_number() OVER (ORDER BY count(value), column_name)::INT AS place
FROM cells GROUP BY column_name HAVING missing_count > 0"""

DUPLICATE_COUNTS = f"""WITH {RAW_CTE},
bases AS (
    SELECT 'row' AS basis, count(*) AS kinds FROM (SELECT DISTINCT * EXCLUDE (article_id) FROM raw)
    UNION ALL SELECT 'text', count(*) FROM (SELECT DISTINCT text FROM raw)
    UNION ALL SELECT 'title', count(*) FROM (SELECT DISTINCT title FROM raw))
SELECT basis, total_rows, total_rows - kinds AS duplicates, {percentage_sql("duplicates", "total_rows")} AS duplicate_pct
FROM (SELECT *, (SELECT count(*) FROM raw) AS total_rows FROM bases)"""

VALUE_CROSSTABS = f"""WITH {EXPLORED_CTE},
categories AS (
    SELECT 'subject' AS dimension, subject AS category, label FROM explored
    UNION ALL SELECT 'year', strftime(day, '%Y'), label FROM explored
    UNION ALL SELECT 'month', monthname(make_date(2000, number, 1)), label
    FROM range(1, 13) calendar(number) LEFT JOIN explored ON month(day) = number)
SELECT dimension, category, {CLASS_COUNTS}, count(label) AS total,
    total / nullif(sum(total) OVER (PARTITION BY dimension), 0) AS share,
    row_number() OVER (PARTITION BY dimension ORDER BY total DESC, category)::INT AS place
FROM categories WHERE category IS NOT NULL GROUP BY dimension, category"""

MONTHLY_RUNNING_TOTALS = f"""WITH {EXPLORED_CTE}
SELECT *, sum(fake_count) OVER (ORDER BY year_month)::BIGINT AS fake_running,
    sum(real_count) OVER (ORDER BY year_month)::BIGINT AS real_running
FROM (SELECT strftime(day, '%Y-%m') AS year_month, {CLASS_COUNTS} FROM explored WHERE day IS NOT NULL GROUP BY ALL)"""

CORPUS_SUMMARY = f"""WITH {EXPLORED_CTE}
SELECT count(*) AS total_records, {FAKE_COUNT} AS fake_count, {REAL_COUNT} AS real_count,
    4 * count(*) - count(title) - count(text) - count(subject) - count(day) AS missing_values,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT label, title, text, subject, day FROM explored))
        AS duplicate_records,
    avg(text_length) FILTER (label = 0) AS avg_text_fake, avg(text_length) FILTER (label = 1) AS avg_text_real,
    avg(title_length) FILTER (label = 0) AS avg_title_fake, avg(title_length) FILTER (label = 1) AS avg_title_real,
    count(DISTINCT subject) AS unique_subjects,
    (SELECT subject FROM explored WHERE subject IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
        AS most_common_subject,
    strftime(min(day), '%Y') AS first_year, strftime(max(day), '%Y') AS last_year,
    (SELECT strftime(day, '%Y') FROM explored WHERE day IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
        AS most_active_year
FROM explored"""

LENGTH_STATISTICS = f"""WITH {_MEASURES}
SELECT measure, CASE label WHEN 0 THEN 'fake' WHEN 1 THEN 'real' ELSE 'all' END AS scope, count(*) AS n,
    avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, median(value) AS median_value, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM measures GROUP BY GROUPING SETS ((measure), (measure, label))"""

LENGTH_HISTOGRAM = f"""WITH {EXPLORED_CTE},
span AS (
    SELECT if(min(text_length) = max(text_length), 0.5, 0)::DOUBLE AS margin,
        min(text_length) - margin AS lo, max(text_length) + margin - lo AS width
    FROM explored),
binned AS (
    SELECT label, least(floor(50 * (text_length - (SELECT lo FROM span)) / (SELECT width FROM span)), 49) AS bin
    FROM explored)
SELECT bin::INT AS bin, (SELECT lo + bin * width / 50 FROM span) AS bin_start,
    (SELECT lo + (bin + 1) * width / 50 FROM span) AS bin_end, fake_count, real_count
FROM (SELECT bins.bin, {CLASS_COUNTS} FROM range(50) bins(bin) LEFT JOIN binned USING (bin) GROUP BY ALL)"""

BOX_PLOTS = f"""WITH {_MEASURES},
boxes AS (
    SELECT measure, label, quantile_cont(value, 0.25) AS q1, median(value) AS median_value,
        quantile_cont(value, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM measures GROUP BY measure, label)
SELECT measure, label, q1, median_value, q3, least(min(value) FILTER (value >= low), q1) AS whisker_low,
    greatest(max(value) FILTER (value <= high), q3) AS whisker_high,
    count(*) FILTER (value < low OR value > high) AS outliers
FROM measures JOIN boxes USING (measure, label) GROUP BY measure, label, q1, median_value, q3"""

CORRELATIONS = f"WITH {EXPLORED_CTE} " + " UNION ALL ".join(
    f"SELECT '{a}' AS variable_a, '{b}' AS variable_b, nullif(corr({a}, {b}), 'nan') AS correlation FROM explored"
    for a in _VARIABLES
    for b in _VARIABLES
)

LABEL_CORRELATIONS = f"""
SELECT row_number() OVER (ORDER BY correlation DESC NULLS LAST, measure)::INT AS place, *
FROM (SELECT variable_b AS measure, correlation FROM ({CORRELATIONS})
    WHERE variable_a = 'label' AND variable_b <> 'label')"""

TOP_WORDS = f"""
SELECT label, row_number() OVER (PARTITION BY label ORDER BY occurrences DESC, word)::INT AS place, word,
    occurrences, occurrences / max(occurrences) OVER (PARTITION BY label) AS weight
FROM ({WORD_COUNTS}) QUALIFY place <= 200"""

COLUMN_TOP_VALUES = f"WITH {_VALUES} SELECT * FROM ranked WHERE place <= 10"

COLUMN_PROFILE = f"""WITH {_VALUES}
SELECT column_name, count(cells.column_name) AS row_count, row_count - count(value) AS missing_count,
    count(DISTINCT value) AS distinct_count, count(*) FILTER (occurrences = 1) AS single_count,
    min(length(value))::INT AS min_length, avg(length(value)) AS mean_length, median(length(value)) AS median_length,
    max(length(value))::INT AS max_length, min(value) FILTER (place = 1) AS top_value,
    coalesce(max(occurrences), 0) AS top_count
FROM (SELECT unnest(['title', 'text', 'subject', 'date', 'label']) AS column_name)
LEFT JOIN cells USING (column_name) LEFT JOIN ranked USING (column_name, value) GROUP BY ALL"""
