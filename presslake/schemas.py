"""Input table schemas and constants shared by all layers."""

FAKE = 0
REAL = 1
LABELS = (FAKE, REAL)

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
SPLITS = (TRAIN, VALIDATION, TEST)

LOGISTIC = "logistic_regression"
SVM = "svm"
BOOSTED = "boosted_trees"
ENSEMBLE = "stacking_ensemble"
BASE_MODELS = (LOGISTIC, SVM, BOOSTED)
MODELS = (*BASE_MODELS, ENSEMBLE)

DEEP_BOOSTING = "depth6_boosting"
FOREST = "random_forest"
FOREST_STACK = "forest_stack"
TUNED_LOGISTIC = "tuned_logistic_regression"

# The two class tables assign IDs independently, so the key must include the label.
ARTICLE_KEY = ("label", "article_id")
RAW_FIELDS = ("title", "text", "subject", "date")
CURATED_COLUMNS = (
    *RAW_FIELDS,
    "label",
    "month",
    "year",
    "year_month",
    "text_length",
    "title_length",
)

CLASS_TABLES = {FAKE: "fake_articles", REAL: "true_articles"}
CLASS_FILES = {FAKE: "Fake.csv", REAL: "True.csv"}
CLASS_FILE_SCHEMA = "title string, text string, subject string, date string"

# Timestamps are stored in UTC without a time zone; declaring them `timestamp` reads them as UTC instants.
TABLE_SCHEMAS = {
    "fake_articles": f"article_id bigint, {CLASS_FILE_SCHEMA}",
    "true_articles": f"article_id bigint, {CLASS_FILE_SCHEMA}",
    "landing_files": (
        "file_name string, last_modified timestamp, file_size bigint, etag string, content binary"
    ),
    "processed_files": "file_name string",
    "subject_map": "raw_subject string, subject string",
    "stop_words": "word string",
    "token_vectors": "token string, vector array<float>",
    "check_requests": "request_id bigint, submitted_at timestamp, text string",
    "probe_cases": "case_id bigint, text string, expected_type string",
    "case_scores": "case_id bigint, model string, expected_type string, probability_real double",
    "eval_scores": "sample_id bigint, model string, split string, label int, probability_real double",
}
