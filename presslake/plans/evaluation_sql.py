"""DuckDB reference SQL for the exact evaluation and comparison queries."""

from presslake.plans.common_sql import FAKE_COUNT, REAL_COUNT

_SCORES = """scores AS (
    SELECT DISTINCT *, (probability_real >= 0.5)::INT AS predicted FROM eval_scores
    WHERE label IN (0, 1) AND probability_real BETWEEN 0 AND 1)"""

_CASES = """cases AS (
    SELECT DISTINCT *, (probability_real >= 0.5)::INT AS predicted FROM case_scores
    WHERE probability_real BETWEEN 0 AND 1)"""

_FOUR_MODELS = "('logistic_regression', 'svm', 'boosted_trees', 'stacking_ensemble')"
_VERDICT_COUNTS = """count(*) FILTER (predicted = 0) AS fake_predictions,
    count(*) FILTER (predicted = 1) AS real_predictions"""

METRIC_TABLE = f"""WITH {_SCORES},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model, split ORDER BY probability_real)
        + (count(*) OVER (PARTITION BY model, split, probability_real) - 1) / 2 AS mid_rank
    FROM scores)
SELECT model, split, count(*) AS samples, avg((predicted = label)::INT) AS accuracy,
    (sum(mid_rank * label) - {REAL_COUNT} * ({REAL_COUNT} + 1) / 2) / nullif({REAL_COUNT} * {FAKE_COUNT}, 0) AS auc,
    avg(probability_real) AS mean_probability, count(*) FILTER (predicted = 0) AS predicted_fake,
    count(*) FILTER (predicted = 1) AS predicted_real
FROM ranked GROUP BY model, split"""

CLASS_REPORT = f"""WITH {_SCORES},
classes AS (
    SELECT model, split, class::VARCHAR AS class_name,
        coalesce(avg((label = class)::INT) FILTER (predicted = class), 0) AS precision_score,
        coalesce(avg((predicted = class)::INT) FILTER (label = class), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
        count(*) FILTER (label = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM scores) GROUP BY model, split, class)
SELECT * FROM classes
UNION ALL
SELECT model, split, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes GROUP BY ALL
UNION ALL
SELECT model, split, 'weighted avg', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
    weighted_avg(f1_score, support), sum(support)::BIGINT
FROM classes GROUP BY model, split"""

CONFUSION_MATRIX = f"""WITH {_SCORES}
SELECT model, split, truth AS label, said AS predicted_label,
    count(*) FILTER (cells.label = truth AND predicted = said) AS samples
FROM (SELECT *, unnest([0, 0, 1, 1]) AS truth, unnest([0, 1, 0, 1]) AS said FROM scores) cells
GROUP BY model, split, truth, said"""

ROC_CURVE = f"""WITH {_SCORES},
steps AS (
    SELECT model, split, probability_real AS threshold, {REAL_COUNT} AS reals, {FAKE_COUNT} AS fakes FROM scores GROUP BY ALL
    UNION SELECT model, split, NULL, 0, 0 FROM scores)
SELECT model, split, row_number() OVER downwards - 1 AS point, threshold,
    sum(reals) OVER downwards::BIGINT AS true_positives, sum(fakes) OVER downwards::BIGINT AS false_positives,
    true_positives / nullif(sum(reals) OVER curve, 0) AS tpr, false_positives / nullif(sum(fakes) OVER curve, 0) AS fpr
FROM steps
WINDOW curve AS (PARTITION BY model, split),
    downwards AS (PARTITION BY model, split ORDER BY threshold DESC NULLS FIRST)"""

THRESHOLD_SWEEP = f"""WITH {_SCORES},
counts AS (
    SELECT model, threshold_pct::INT AS threshold_pct,
        count(*) FILTER (label = 1 AND probability_real > threshold_pct / 100) AS tp,
        count(*) FILTER (label = 0 AND probability_real > threshold_pct / 100) AS fp,
        count(*) FILTER (label = 1 AND probability_real <= threshold_pct / 100) AS fn
    FROM (SELECT *, unnest(range(1, 100)) AS threshold_pct FROM scores WHERE split = 'validation') GROUP BY ALL)
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score, coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
    row_number() OVER (PARTITION BY model ORDER BY f1_score DESC, threshold_pct) = 1 AS is_best
FROM counts"""

CASE_VERDICTS = f"""WITH {_CASES}
SELECT case_id, model, expected_type, if(predicted = 1, 'REAL', 'FAKE') AS prediction, predicted AS predicted_label,
    probability_real, 1 - probability_real AS probability_fake,
    CASE WHEN probability_real >= 0.8 THEN 'real' WHEN probability_real >= 0.6 THEN 'likely_real'
        WHEN probability_real >= 0.5 THEN 'neutral' WHEN probability_real >= 0.4 THEN 'suspect'
        WHEN probability_real >= 0.2 THEN 'likely_fake' ELSE 'fake' END AS band
FROM cases"""

VERDICTS_BY_EXPECTED_TYPE = f"""WITH {_CASES}
SELECT model, expected_type, {_VERDICT_COUNTS} FROM cases WHERE expected_type IS NOT NULL GROUP BY ALL"""

INFERENCE_SUMMARY = f"""WITH {_CASES}
SELECT model, count(*) AS total_cases, {_VERDICT_COUNTS},
    avg(probability_real) FILTER (expected_type = 'fake') AS avg_prob_fake_cases,
    avg(probability_real) FILTER (expected_type = 'real') AS avg_prob_real_cases,
    avg(probability_real) FILTER (expected_type = 'neutral') AS avg_prob_neutral_cases,
    avg(probability_real) FILTER (expected_type = 'borderline') AS avg_prob_borderline_cases
FROM cases GROUP BY model"""

AGREEMENT_MATRIX = f"""WITH {_CASES},
against AS (SELECT *, unnest((SELECT list(DISTINCT model) FROM cases)) AS other FROM cases)
SELECT a.model AS model_a, a.other AS model_b, count(b.case_id) AS shared_cases,
    count(*) FILTER (a.predicted = b.predicted) AS agreeing_cases,
    100 * agreeing_cases / nullif(shared_cases, 0) AS agreement_pct
FROM against a LEFT JOIN cases b ON a.case_id = b.case_id AND a.other = b.model GROUP BY a.model, a.other"""

FULL_AGREEMENT = f"""WITH {_CASES}
SELECT count(*) FILTER (models = 4) AS total_cases, count(*) FILTER (models < 4) AS incomplete_cases,
    count(*) FILTER (models = 4 AND verdicts = 1) AS full_agreement,
    100 * full_agreement / nullif(total_cases, 0) AS full_agreement_rate
FROM (SELECT count(*) AS models, count(DISTINCT predicted) AS verdicts
    FROM cases WHERE model IN {_FOUR_MODELS} GROUP BY case_id)"""

PROBABILITY_TABLE = f"""WITH {_CASES}
PIVOT (FROM cases WHERE model IN {_FOUR_MODELS}) ON model IN {_FOUR_MODELS}
USING max(probability_real) GROUP BY case_id"""
