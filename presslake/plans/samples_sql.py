"""DuckDB SQL equivalents of the learning sample and split count queries."""

from presslake.plans.common_sql import ARTICLES_CTE, FAKE_COUNT, REAL_COUNT

LEARNING_SAMPLES = f"""WITH {ARTICLES_CTE}
SELECT label, min(article_id) AS article_id, concat(title, ' ', text, ' ', subject) AS content
FROM articles GROUP BY label, title, text, subject, date"""

SPLIT_LABEL_COUNTS = f"""WITH samples AS ({LEARNING_SAMPLES}),
numbered AS (
    SELECT label, row_number() OVER (PARTITION BY label) AS number, count(*) OVER (PARTITION BY label) AS n
    FROM samples),
dealt AS (
    SELECT label, CASE WHEN number <= ceil(n / 5) THEN 'test'
        WHEN number <= ceil(n / 5) + ceil((n - ceil(n / 5)) / 4) THEN 'validation' ELSE 'train' END AS split
    FROM numbered)
SELECT split, count(label) AS records, {FAKE_COUNT} AS fake_count, {REAL_COUNT} AS real_count,
    records / nullif(sum(records) OVER (), 0) AS share
FROM (SELECT unnest(['train', 'validation', 'test']) AS split) LEFT JOIN dealt USING (split) GROUP BY split"""
