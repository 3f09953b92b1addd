"""Detect personally identifiable information (PII) by weak supervision, using only DataFrame functions.

Labelers vote on candidate spans (see ``pii_labelers``). Expectation-maximization estimates each
labeler's accuracy from their agreement across the corpus, without hand-labeled data. The resulting
probabilistic labels train a logistic regression classifier, which then scores every span.

Both models depend only on a span's kind, votes and binary features (``traits``), so the driver only
collects counts for at most 11 * 3 ** 5 * 2 ** 4 patterns.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.functions.binding import bind_once
from firmscope.llm.frames import text_or_empty
from firmscope.llm.pii_labelers import (
    PII_KINDS,
    LABELERS,
    N_FEATURES,
    find_candidate_spans,
    array_scan,
)

# Prior labeler accuracy, and the strength of that prior as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 20
# Labelers are assumed to be better than chance but never perfect.
_ACCURACY_RANGE = (0.6, 0.99)
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler accuracies and logistic regression weights for kinds, votes and span features."""

    accuracies: dict[str, float]
    kind_weights: list[float]
    feature_weights: list[float]

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a candidate is PII."""
        features = F.concat(candidate["votes"], candidate["traits"])
        terms = F.zip_with(
            features, F.lit(self.feature_weights), lambda value, weight: value * weight
        )
        logit = F.aggregate(
            terms,
            F.lit(self.kind_weights)[candidate["kind"]],
            lambda acc, term: acc + term,
        )
        return 1 / (1 + F.exp(-logit))

    def spans(self, candidates: Column) -> Column:
        """Return accepted candidates as structs of ``kind``, ``start``, ``end``, ``probability`` and ``certain``."""

        def classify(candidate: Column) -> Column:
            is_certain = F.lit([kind.certain for kind in PII_KINDS])[candidate["kind"]]
            is_valid = candidate["votes"][LABELERS.index("validity")] >= 0
            probability = self.probability(candidate)
            span = F.struct(
                F.lit([kind.name for kind in PII_KINDS])[candidate["kind"]].alias(
                    "kind"
                ),
                candidate["start"].alias("start"),
                candidate["end"].alias("end"),
                probability.alias("probability"),
                is_certain.alias("certain"),
            )
            return F.when(
                F.when(is_certain, is_valid).otherwise(probability > 0.5), span
            )

        return F.array_compact(F.transform(candidates, classify))


def fit_span_classifier(df: DataFrame, candidates: Column) -> SpanClassifier:
    """Fit a classifier on the ``candidates`` of all rows. If there are none, labelers are weighted equally."""
    patterns = sorted(
        df.select(F.inline(candidates))
        .groupBy("kind", "votes", "traits")
        .count()
        .collect()
    )
    counts = np.array([pattern["count"] for pattern in patterns], float)
    kinds = np.eye(len(PII_KINDS))[[pattern.kind for pattern in patterns]]
    votes = np.array([pattern.votes for pattern in patterns], float).reshape(
        -1, len(LABELERS)
    )
    features = np.array([pattern.traits for pattern in patterns], float).reshape(
        -1, N_FEATURES
    )

    accuracies = estimate_accuracies(votes, counts)
    # With little data, this prior keeps the classifier close to the weighted majority vote.
    prior = np.concatenate(
        [np.zeros(len(PII_KINDS)), _logit(accuracies), np.zeros(N_FEATURES)]
    )
    # Label each span by the weighted vote, and use the vote's confidence as its sample weight.
    posterior = _sigmoid(votes @ _logit(accuracies))
    sample_weights = counts * np.abs(2 * posterior - 1)
    weights = _fit_logistic(
        np.hstack([kinds, votes, features]), posterior > 0.5, sample_weights, prior
    ).tolist()
    return SpanClassifier(
        dict(zip(LABELERS, accuracies.tolist())),
        weights[: len(PII_KINDS)],
        weights[len(PII_KINDS) :],
    )


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximization over vote pattern counts.

    Labeler errors are assumed to be independent. A single vote carries no information about accuracy,
    so only patterns with multiple votes are used.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    while True:
        posterior = _sigmoid(votes @ _logit(accuracies))[:, None]
        expected_correct = counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        estimate = (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            counts @ np.abs(votes) + _PRIOR_VOTES
        )
        estimate = estimate.clip(*_ACCURACY_RANGE)
        if np.abs(estimate - accuracies).max() < _TOLERANCE:
            return estimate
        accuracies = estimate


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None, text_column: str = "text"
) -> DataFrame:
    """Add a ``spans`` column with the PII found in each row's full text, sorted by start and then kind.

    Offsets are in code points, and ``end`` is exclusive. Valid email addresses, IP addresses, card
    numbers and international phone numbers are marked ``certain``; the classifier adds spans of other
    kinds. Spans of different kinds may overlap. If no ``classifier`` is given, one is fitted on the
    documents first. Null and empty texts have no spans, duplicate rows get identical spans, and empty
    input produces empty output.
    """
    candidates = find_candidate_spans(text_or_empty(text_column))
    return docs.withColumn(
        "spans", (classifier or fit_span_classifier(docs, candidates)).spans(candidates)
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with its kind, e.g. ``[email]``. Overlapping spans are merged into the first."""

    def replace_spans(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def render_segment(span: Column, prev_end: Column) -> Column:
            segment = F.concat(
                slice_text(prev_end, span["start"]),
                F.lit("["),
                span["kind"],
                F.lit("]"),
            )
            return F.when(span.isNull(), slice_text(prev_end, F.size(chars))).when(
                span["start"] >= prev_end, segment
            )

        return F.array_join(F.zip_with(spans, max_ends, render_segment), "")

    redacted = bind_once(
        F.split(text, ""),
        lambda chars: replace_spans(chars, array_scan(spans["end"], F.greatest)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression, L2-regularized towards ``prior``, by Newton steps with a fixed Hessian bound."""
    scaled_weights = sample_weights / (sample_weights.sum() + _PRIOR_VOTES)
    l2 = 0.01
    hessian_bound = features.T * scaled_weights @ features / 4 + l2 * np.eye(len(prior))
    coefs = prior
    while True:
        gradient = features.T @ (
            scaled_weights * (_sigmoid(features @ coefs) - labels)
        ) + l2 * (coefs - prior)
        if np.abs(gradient).max() < _TOLERANCE:
            return coefs
        coefs = coefs - np.linalg.solve(hessian_bound, gradient)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
