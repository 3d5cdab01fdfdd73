"""DuckDB reference SQL for the dashboard queries."""

from presslake.plans.common_sql import (
    ARTICLES_CTE,
    CLASS_COUNTS,
    FAKE_COUNT,
    REAL_COUNT,
    mean,
    percentage_sql,
    rounded_ratio_sql,
)

_LONG_NAME = "if(label = 0, 'Fake News', 'Real News') AS news_type"
_SHORT_NAME = "if(label = 0, 'Fake', 'Real') AS news_type"
_BUCKET = """CASE WHEN text_length < 500 THEN 1 WHEN text_length < 1000 THEN 2 WHEN text_length < 2000 THEN 3
    WHEN text_length < 3000 THEN 4 WHEN text_length < 5000 THEN 5 ELSE 6 END"""

OVERVIEW_KPIS = f"""WITH {ARTICLES_CTE}
SELECT count(*) AS total_articles, {FAKE_COUNT} AS fake_news_count, {REAL_COUNT} AS real_news_count,
    {percentage_sql(FAKE_COUNT)} AS fake_percentage, {percentage_sql(REAL_COUNT)} AS real_percentage,
    count(DISTINCT subject) AS unique_subjects, count(DISTINCT year) AS year_span,
    {mean("text_length", 2)} AS avg_text_length, {mean("title_length", 2)} AS avg_title_length
FROM articles"""

LABEL_BALANCE = f"""WITH {ARTICLES_CTE}
SELECT label, {_LONG_NAME}, count(*) AS total_articles, {percentage_sql("count(*)", "sum(count(*)) OVER ()")} AS percentage,
    CASE WHEN percentage BETWEEN 40 AND 60 THEN 'Balanced' WHEN percentage > 60 THEN 'Over-represented'
        ELSE 'Under-represented' END AS status,
    count(DISTINCT subject) AS unique_subjects,
    {rounded_ratio_sql("count(*)", "count(DISTINCT subject)")} AS articles_per_subject
FROM articles GROUP BY label"""

PERIOD_SNAPSHOT = f"""WITH {ARTICLES_CTE}
SELECT DATE '2018-03-01' AS report_date, 'Week of 2018-03-01' AS period_name, count(*) AS total_articles,
    {percentage_sql(FAKE_COUNT)} AS fake_rate, count(DISTINCT subject) AS active_subjects,
    count(DISTINCT year_month) AS active_periods, {mean("text_length")} AS avg_article_length,
    max(text_length) AS longest_article, min(text_length) AS shortest_article
FROM articles"""

SUMMARY_CARD = f"""WITH {ARTICLES_CTE}
SELECT count(*) || ' Total Articles' AS metric1,
    {FAKE_COUNT} || ' Fake (' || printf('%.1f', {percentage_sql(FAKE_COUNT, digits=1)}) || '%)' AS metric2,
    count(DISTINCT subject) || ' Subjects' AS metric3, count(DISTINCT year) || ' Years' AS metric4,
    {percentage_sql(FAKE_COUNT, digits=1)} AS fake_news_percentage
FROM articles"""

SUBJECT_BREAKDOWN = f"""WITH {ARTICLES_CTE}
SELECT subject, count(*) AS article_count, {percentage_sql("count(*)", "sum(count(*)) OVER ()")} AS percentage,
    {CLASS_COUNTS}, {percentage_sql(FAKE_COUNT)} AS fake_percentage, {percentage_sql(REAL_COUNT)} AS real_percentage
FROM articles GROUP BY subject"""

TOP_FAKE_SUBJECTS = f"""WITH {ARTICLES_CTE}
SELECT row_number() OVER (ORDER BY fake_rate DESC, subject NULLS LAST)::INT AS place, *
FROM (SELECT subject, {FAKE_COUNT} AS fake_count, count(*) AS total_count, {percentage_sql(FAKE_COUNT)} AS fake_rate
    FROM articles GROUP BY subject HAVING count(*) >= 10)
QUALIFY place <= 10"""

SUBJECT_LENGTHS = f"""WITH {ARTICLES_CTE}
SELECT subject, count(*) AS total_articles, {mean("text_length")} AS avg_text_length,
    {mean("title_length")} AS avg_title_length, min(text_length) AS min_text_length,
    max(text_length) AS max_text_length, round(stddev_samp(text_length)) AS stddev_text_length
FROM articles GROUP BY subject"""

TRENDING_SUBJECTS = f"""WITH {ARTICLES_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, subject NULLS LAST)::INT AS place, year, subject,
    count(*) AS article_count, {FAKE_COUNT} AS fake_count
FROM articles WHERE year = (SELECT max(year) FROM articles) GROUP BY year, subject QUALIFY place <= 10"""

SUBJECT_YEAR_MATRIX = f"""WITH {ARTICLES_CTE}
SELECT subject, year, count(*) AS article_count, {CLASS_COUNTS} FROM articles WHERE year IS NOT NULL GROUP BY ALL"""

COMPLETENESS = f"""WITH {ARTICLES_CTE}
SELECT count(*) AS total_records, count(*) - count(nullif(title, '')) AS missing_title,
    count(*) - count(nullif(text, '')) AS missing_text, count(*) - count(nullif(subject, '')) AS missing_subject,
    count(*) - count(year) AS missing_year, count(*) - count(month) AS missing_month,
    count(*) FILTER (text = '') AS zero_length_text,
    {percentage_sql("count(*) FILTER (title <> '' AND text <> '' AND subject <> '')")} AS data_completeness_pct
FROM articles"""

YEARLY_TREND = f"""WITH {ARTICLES_CTE}
SELECT *, total_articles - prev_year_count AS growth, {percentage_sql("growth", "prev_year_count")} AS growth_percentage
FROM (SELECT year, count(*) AS total_articles, {CLASS_COUNTS}, {percentage_sql(FAKE_COUNT)} AS fake_percentage,
        lag(count(*)) OVER (ORDER BY year) AS prev_year_count
    FROM articles WHERE year IS NOT NULL GROUP BY year)"""

YEARLY_LENGTHS = f"""WITH {ARTICLES_CTE}
SELECT year, count(*) AS record_count, min(text_length) AS min_length, max(text_length) AS max_length,
    {mean("text_length")} AS avg_length
FROM articles WHERE year IS NOT NULL GROUP BY year"""

MONTH_SEASONALITY = f"""WITH {ARTICLES_CTE}
SELECT month, count(*) AS total_articles, {CLASS_COUNTS}, {mean("text_length")} AS avg_text_length
FROM articles WHERE month IS NOT NULL GROUP BY month ORDER BY month"""

MONTHLY_SERIES = f"""WITH {ARTICLES_CTE}
SELECT year_month, count(*) AS total_articles, {CLASS_COUNTS}, {percentage_sql(FAKE_COUNT)} AS fake_rate
FROM articles WHERE year_month IS NOT NULL GROUP BY year_month"""

LATEST_MONTHS = f"""WITH {ARTICLES_CTE}
SELECT year_month, count(*) AS articles, {CLASS_COUNTS}
FROM articles WHERE year_month IS NOT NULL GROUP BY year_month ORDER BY year_month DESC LIMIT 12"""

PERIOD_RISK = f"""WITH {ARTICLES_CTE}
SELECT year_month, count(*) AS total, {FAKE_COUNT} AS fake_count, {percentage_sql(FAKE_COUNT)} AS fake_rate,
    CASE WHEN fake_rate > 60 THEN 'High Risk' WHEN fake_rate > 40 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_level
FROM articles WHERE year_month IS NOT NULL GROUP BY year_month HAVING count(*) >= 10"""

LENGTH_BUCKETS = f"""WITH {ARTICLES_CTE}
SELECT ['0-500', '500-1000', '1000-2000', '2000-3000', '3000-5000', '5000+'][bucket_order] AS length_bucket, *
FROM (SELECT {_BUCKET} AS bucket_order, count(*) AS articles, {CLASS_COUNTS} FROM articles GROUP BY ALL)"""

FAKE_SHARE_BY_LENGTH = f"""WITH {ARTICLES_CTE}
SELECT CASE WHEN text_length < 1000 THEN 'Short' WHEN text_length < 3000 THEN 'Medium' ELSE 'Long' END
    AS length_category, count(*) AS total, {CLASS_COUNTS}, {percentage_sql(FAKE_COUNT)} AS fake_percentage
FROM articles GROUP BY ALL"""

LENGTH_BY_LABEL = f"""WITH {ARTICLES_CTE}
SELECT {_LONG_NAME}, count(*) AS articles, {mean("text_length")} AS avg_length,
    {mean("title_length")} AS avg_title_length, min(text_length) AS min_length, max(text_length) AS max_length,
    round(stddev_samp(text_length)) AS stddev_length, median(text_length) AS median_length
FROM articles GROUP BY label"""

TITLE_BANDS = f"""WITH {ARTICLES_CTE}
SELECT {_LONG_NAME}, {mean("title_length", 2)} AS avg_title_length, min(title_length) AS min_title_length,
    max(title_length) AS max_title_length, round(stddev_samp(title_length), 2) AS stddev_title_length,
    count(*) FILTER (title_length < 50) AS short_titles,
    count(*) FILTER (title_length BETWEEN 50 AND 100) AS medium_titles,
    count(*) FILTER (title_length > 100) AS long_titles
FROM articles GROUP BY label"""

LONG_OUTLIERS = f"""WITH {ARTICLES_CTE}
SELECT row_number() OVER (ORDER BY text_length DESC, label, article_id)::INT AS place, {_SHORT_NAME},
    article_id, subject, title, text_length, year_month
FROM articles WHERE text_length > (SELECT round(quantile_cont(text_length, 0.95), 4) FROM articles)
QUALIFY place <= 50"""

SHORT_OUTLIERS = f"""WITH {ARTICLES_CTE}
SELECT row_number() OVER (ORDER BY text_length, label, article_id)::INT AS place, {_SHORT_NAME},
    article_id, subject, title, text_length, year_month
FROM articles
WHERE text_length > 0 AND text_length < (SELECT round(quantile_cont(text_length, 0.05), 4) FROM articles)
QUALIFY place <= 50"""

LONGEST_PER_LABEL = f"""WITH {ARTICLES_CTE}
SELECT {_SHORT_NAME},
    row_number() OVER (PARTITION BY label ORDER BY text_length DESC NULLS LAST, article_id)::INT AS place,
    article_id, subject, left(title, 100) AS title_preview, text_length, year
FROM articles QUALIFY place <= 10"""

DUPLICATE_TITLES = f"""WITH {ARTICLES_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, title NULLS LAST)::INT AS place, title, count(*) AS occurrence,
    count(DISTINCT label) AS different_labels,
    string_agg(DISTINCT label::VARCHAR, ', ' ORDER BY label::VARCHAR) AS label_list,
    string_agg(DISTINCT subject, ', ' ORDER BY subject) AS subject_list
FROM articles GROUP BY title HAVING count(*) > 1 QUALIFY place <= 20"""

FILTER_ARTICLES = f"""WITH {ARTICLES_CTE}
SELECT filter_name, label, article_id, title, text, subject, date, month, year, year_month, text_length, title_length
FROM (SELECT 'subject' AS filter_name, * FROM articles WHERE subject = 'World'
    UNION ALL SELECT 'year', * FROM articles WHERE year = '2017'
    UNION ALL SELECT 'label', * FROM articles WHERE label = 0
    UNION ALL SELECT 'year_range', * FROM articles WHERE year BETWEEN '2015' AND '2016')"""

FILTERED_ROLLUP = f"""WITH {ARTICLES_CTE}
SELECT preset, subject, year_month, count(*) AS articles, {CLASS_COUNTS}
FROM (SELECT 'all' AS preset, * FROM articles
    UNION ALL SELECT 'politics_2017', * FROM articles WHERE subject = 'Politics' AND year = '2017'
    UNION ALL SELECT 'fake', * FROM articles WHERE label = 0)
GROUP BY ALL"""

ROLLUP_TABLE = f"""WITH {ARTICLES_CTE}
SELECT year_month, subject, label, {_BUCKET} AS length_bucket, count(*) AS articles, count(text) AS texts,
    count(title) AS titles, coalesce(sum(text_length), 0)::BIGINT AS text_sum,
    coalesce(sum(text_length::BIGINT * text_length), 0)::BIGINT AS text_sum_squares,
    coalesce(sum(title_length), 0)::BIGINT AS title_sum, min(text_length) AS text_min, max(text_length) AS text_max
FROM articles GROUP BY ALL"""

MONTHLY_STREAM = f"""WITH {ARTICLES_CTE}
SELECT year_month, subject, count(*) AS articles, {CLASS_COUNTS} FROM articles GROUP BY ALL"""
