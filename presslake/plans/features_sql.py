"""DuckDB SQL equivalents of the feature queries that have exact results."""

from presslake.features.style import PUNCTUATION_MARKS, STYLE_FEATURES
from presslake.plans.common_sql import RAW_CTE, TOKEN_PATTERN, WORD_PATTERN

_DOCUMENTS = f"{RAW_CTE}, documents AS (SELECT label, article_id, concat(title, ' ', text) AS content FROM raw)"

_RATIOS = ", ".join(
    f"(len(string_split(content, '{mark}')) - 1) / (len_text + 1) AS {name}_ratio"
    for name, mark in PUNCTUATION_MARKS.items()
)
_Z_SCORES = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0) AS {name}"
    for name in STYLE_FEATURES
)


def _term_counts_sql(texts: str, key: str) -> str:
    return f"""
    SELECT {key}, term, count(*) AS tf FROM (
        SELECT {key}, unnest(words || list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1]))
            AS term
        FROM (SELECT {key}, list_filter(regexp_extract_all(lower(content), {TOKEN_PATTERN}), lambda w: length(w) > 1)
            AS words FROM {texts}))
    GROUP BY ALL"""


_VOCABULARY = f"""{_DOCUMENTS}, counts AS ({_term_counts_sql("documents", "label, article_id")}),
vocabulary AS (
    SELECT term, sum(tf)::BIGINT AS occurrences, count(*) AS doc_freq,
        ln((1 + (SELECT count(*) FROM documents)) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY term ORDER BY occurrences DESC, term LIMIT 5000)"""

HANDCRAFTED_FEATURES = rf"""WITH {_DOCUMENTS}
SELECT label, article_id, length(content)::INT AS len_text, len(words)::INT AS num_words,
    coalesce(list_avg(list_transform(words, lambda word: length(word))), 0) AS avg_word_length,
    (len(string_split(content, '.')) - 1)::INT AS num_sentences,
    len(regexp_extract_all(content, '\p{{Lu}}'))::INT AS num_uppercase, {_RATIOS},
    if(num_words = 0, 0, 206.835 - 1.015 * num_words / greatest(1, num_sentences)
        - 84.6 * len(regexp_extract_all(content, '[aeiouyAEIOUY]+')) / num_words) AS readability
FROM (SELECT *, regexp_extract_all(content, {WORD_PATTERN}) AS words FROM documents)"""

FEATURE_SCALING = f"SELECT label, article_id, {_Z_SCORES} FROM ({HANDCRAFTED_FEATURES})"

TFIDF_VOCABULARY = f"""WITH {_VOCABULARY}
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, occurrences, doc_freq, idf FROM vocabulary"""

TFIDF_WEIGHTS = f"""WITH {_VOCABULARY}
SELECT label, article_id, term, tf::INT AS tf,
    tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY label, article_id)) AS weight
FROM counts JOIN vocabulary USING (term)"""

TFIDF_REQUEST_WEIGHTS = f"""WITH {_VOCABULARY},
requests AS (SELECT DISTINCT request_id, text AS content FROM check_requests)
SELECT request_id, term, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY request_id)) AS weight
FROM ({_term_counts_sql("requests", "request_id")}) JOIN vocabulary USING (term)"""

SENTENCE_EMBEDDINGS = f"""WITH {_DOCUMENTS},
uses AS (
    SELECT label, article_id, token, count(*) AS n
    FROM (SELECT label, article_id, unnest(regexp_extract_all(lower(content), {TOKEN_PATTERN})) AS token FROM documents)
    GROUP BY ALL),
cells AS (
    SELECT token, unnest(vector)::DOUBLE AS value, unnest(range(384)) AS position FROM token_vectors
    WHERE len(vector) = 384 AND len(list_filter(vector, lambda x: isfinite(x))) = 384),
means AS (
    SELECT label, article_id, position, sum(n) AS known, sum(n * value) / sum(n) AS value
    FROM uses JOIN cells USING (token) GROUP BY ALL)
SELECT label, article_id, coalesce(max(known), 0)::INT AS known_tokens,
    if(max(known) IS NULL, list_resize([]::DOUBLE[], 384, 0), list(value ORDER BY position)) AS embedding
FROM documents LEFT JOIN means USING (label, article_id) GROUP BY label, article_id"""
