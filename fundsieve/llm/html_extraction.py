"""Extract the main text of web pages by minimum-cut labelling of their blocks.

A classifier assigns each block log-odds of being content, based on its text shape features and
enclosing markup. These become the capacities of the edges to the content or boilerplate terminal.
Edges between neighbouring blocks, weighted by proximity in the DOM tree, penalize label changes.
The minimum cut is then the globally optimal labelling of the page.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length, lit, pmod, xxhash64

from fundsieve.llm.html_blocks import (
    ARTICLE,
    BOILERPLATE,
    MAIN,
    UNMARKED,
    WRAPPER,
    Block,
    extract_text_blocks,
)
from fundsieve.llm.min_cut import find_source_side
from fundsieve.llm.packets import Batches

# Prior weights for `_shape_features`: intercept, bit length of the word count, link density,
# heading flag, and sentence-ending punctuation flag.
PRIOR_WEIGHTS = (-2.0, 0.6, -5.0, 1.0, 1.0)
_PRIOR_PRECISION = 20.0

# Shape features alone can reject a list of links in an article, but never accept an advert.
_SHAPE_LOG_ODDS_BOUNDS = (-4.5, 3.0)
_REGION_LOG_ODDS = {
    ARTICLE: 4.0,
    MAIN: 2.0,
    UNMARKED: 0.0,
    WRAPPER: -6.0,
    BOILERPLATE: -8.0,
}
_OUTSIDE_CONTENT_LOG_ODDS = -4.0

# Penalty for ambiguous labels. Prose outweighs it, and it shrinks as they cover more of the page.
_AMBIGUOUS_LOG_ODDS = -2.0

_ADJACENT = 2.0
_SIBLING = 0.5
_ACROSS_REGIONS = 0.1
_CAPACITY_SCALE = 100


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] | None = None
) -> DataFrame:
    """Add ``text`` (the content blocks of each page's ``html``, joined by spaces) and ``n_chars``.

    If ``weights`` is omitted, the block classifier is first fitted to ``pages``. Pages that are
    null, empty or without content get an empty string. Each row is parsed whole, without a shuffle.
    """
    weights = tuple(fit_block_classifier(pages) if weights is None else weights)

    @arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py() or "", weights) for page in html],
            pa.string(),
        )

    extracted = pages.withColumn("text", extract("html"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def fit_block_classifier(pages: DataFrame, training_pages: int = 2000) -> list[float]:
    """Fit logistic regression weights for block shape features on about ``training_pages`` pages.

    Pages are sampled by hash. Labels are derived from the markup: blocks in an article are content,
    and those in menus, footers and similar regions are not. If there are no such blocks, the prior
    weights are returned.
    """

    def count_examples(batches: Batches) -> Batches:
        for batch in batches:
            counts = Counter(
                (block.region == ARTICLE, *_shape_features(block))
                for page in batch["html"]
                for block in extract_text_blocks(page.as_py() or "")
                if block.region == BOILERPLATE
                or block.region == ARTICLE
                and not block.is_doubted
            )
            rows = pa.array(
                [list(map(float, row)) for row in counts], pa.list_(pa.float64())
            )
            yield pa.record_batch(
                {"example": rows, "n": pa.array(counts.values(), pa.int64())}
            )

    is_sampled = pmod(xxhash64("html"), lit(max(pages.count(), 1))) < training_pages
    # The features have low cardinality, so there are at most a few thousand distinct examples.
    examples = (
        pages.filter(is_sampled)
        .select("html")
        .mapInArrow(count_examples, "example array<double>, n long")
    )
    rows = sorted(examples.groupBy("example").sum("n").collect())
    table = np.array([[n, *example] for example, n in rows]).reshape(
        -1, len(PRIOR_WEIGHTS) + 2
    )
    return _fit_logistic_regression(
        table[:, 2:], labels=table[:, 1], counts=table[:, 0]
    ).tolist()


def extract_page_text(html: str, weights: Sequence[float] = PRIOR_WEIGHTS) -> str:
    """Extract the main text of a single page."""
    blocks = extract_text_blocks(html)
    terminal_capacities = [
        round(_CAPACITY_SCALE * score) for score in _log_odds(blocks, weights)
    ]
    content_mask = find_source_side(terminal_capacities, _smoothness_edges(blocks))
    return " ".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def _shape_features(block: Block) -> tuple[float, ...]:
    log_word_count = (block.text.count(" ") + 1).bit_length()
    return (
        1,
        log_word_count,
        round(block.link_share, 1),
        block.is_heading,
        block.text[-1] in ".!?…。",
    )


def _log_odds(blocks: list[Block], weights: Sequence[float]) -> Iterator[float]:
    regions = {block.region for block in blocks}
    region_scores = dict(_REGION_LOG_ODDS)
    if ARTICLE in regions:
        region_scores[MAIN] = region_scores[UNMARKED]
    if regions & {ARTICLE, MAIN}:
        region_scores[UNMARKED] = _OUTSIDE_CONTENT_LOG_ODDS
    lower, upper = _SHAPE_LOG_ODDS_BOUNDS
    ambiguous_chars = sum(block.prose for block in blocks if block.is_doubted)
    penalty = _AMBIGUOUS_LOG_ODDS * (
        1 - ambiguous_chars / max(sum(block.prose for block in blocks), 1)
    )
    for block in blocks:
        score = sum(map(mul, weights, _shape_features(block)))
        yield min(max(score, lower), upper) + region_scores[
            block.region
        ] + penalty * block.is_doubted


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield each block's edges to the previous block and, if different, its previous sibling."""
    last_child: dict[int, int] = {}
    for index, block in enumerate(blocks):
        edge_weights = {last_child.get(block.parent, -1): _SIBLING}
        edge_weights[index - 1] = _ADJACENT / max(block.distance, 2)
        last_child[block.parent] = index
        for neighbour, weight in edge_weights.items():
            if neighbour >= 0:
                region_factor = (
                    1 if blocks[neighbour].region == block.region else _ACROSS_REGIONS
                )
                yield neighbour, index, math.ceil(
                    _CAPACITY_SCALE * weight * region_factor
                )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the MAP weights under a Gaussian prior, bounding the Hessian to avoid overshooting."""
    prior = np.array(PRIOR_WEIGHTS)
    hessian_bound = features.T * counts @ features / 4 + _PRIOR_PRECISION * np.eye(
        len(prior)
    )
    weights, step = prior, np.inf
    while np.abs(step).max() > 1e-7:
        residuals = labels - (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (counts * residuals) - _PRIOR_PRECISION * (
            weights - prior
        )
        step = np.linalg.solve(hessian_bound, gradient)
        weights = weights + step
    return weights
