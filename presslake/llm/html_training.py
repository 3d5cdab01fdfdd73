"""Train the HTML extraction block classifier on pages labelled with their main text."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslake.llm.arrays import iter_byte_values
from presslake.llm.html_blocks import parse_blocks
from presslake.llm.html_text import (
    DEFAULT_WEIGHTS,
    BlockFeatures,
    extract_block_features,
)

# Two features lie between 0 and 1 and seven are flags, so at most 21 * 21 * 2**7 patterns exist.
FEATURE_STEPS = 20
PRIOR_STRENGTH = 0.1
MAX_NEWTON_STEPS = 100
TOLERANCE = 1e-8


def fit_block_weights(
    pages: DataFrame,
    *,
    html_column: str = "html",
    text_column: str = "text",
    prior: BlockFeatures = DEFAULT_WEIGHTS,
    prior_strength: float = PRIOR_STRENGTH,
) -> BlockFeatures:
    """Fit weights for `with_main_text` by logistic regression over all blocks of all pages.

    A block is labelled as content if it matches a line of its page's main text after whitespace
    normalisation. Spark counts the blocks per feature pattern in one pass, and only that bounded
    aggregate is collected to the driver. The weights are regularised towards `prior`, so they fall
    back to it wherever the training data has no signal.

    Pages with a null main text are unlabelled and ignored, while an empty one marks every block as
    boilerplate. Null html has no blocks, duplicate rows count each time and other columns are ignored.
    """
    labelled = pages.filter(pages[text_column].isNotNull())
    labelled = labelled.select(
        pages[html_column].alias("html"), pages[text_column].alias("text")
    )
    patterns = labelled.mapInArrow(
        _count_patterns, "pattern binary, blocks long, content long"
    ).groupBy("pattern")
    pattern_counts = sorted(patterns.agg(F.sum("blocks"), F.sum("content")).collect())
    if not pattern_counts:
        return prior
    quantised, block_counts, content_counts = zip(*pattern_counts, strict=True)
    features = (
        np.frombuffer(b"".join(quantised), np.uint8).reshape(len(quantised), -1)
        / FEATURE_STEPS
    )
    weights = _fit_logistic_regression(
        features,
        np.array(block_counts),
        np.array(content_counts),
        np.array(prior, float),
        prior_strength,
    )
    return BlockFeatures(*weights.tolist())


def _count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals, positives = Counter(), Counter()
    for batch in batches:
        for html, text in zip(
            iter_byte_values(batch["html"]),
            iter_byte_values(batch["text"]),
            strict=True,
        ):
            lines = {
                " ".join(line.split())
                for line in text.decode(errors="replace").split("\n")
            }
            blocks, elements = parse_blocks(html.decode(errors="replace"))
            for block, features in zip(
                blocks, extract_block_features(blocks, elements), strict=True
            ):
                pattern = bytes(round(FEATURE_STEPS * value) for value in features)
                totals[pattern] += 1
                positives[pattern] += block.text in lines
    if totals:
        yield pa.record_batch(
            {
                "pattern": list(totals),
                "blocks": list(totals.values()),
                "content": list(positives.values()),
            }
        )


def _fit_logistic_regression(
    features: np.ndarray,
    totals: np.ndarray,
    positives: np.ndarray,
    prior: np.ndarray,
    strength: float,
) -> np.ndarray:
    """Minimise log loss plus an L2 penalty centred on `prior`, using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            totals @ np.logaddexp(0, logits)
            - positives @ logits
            + strength / 2 * np.sum((weights - prior) ** 2)
        )

    weights = prior
    for _ in range(MAX_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (totals * probs - positives) + strength * (
            weights - prior
        )
        hessian = features.T * (
            totals * probs * (1 - probs)
        ) @ features + strength * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < TOLERANCE:
            break
    return weights
