"""Linear support vector machines (SVMs) on hashed byte n-grams, with one-vs-one multiclass voting."""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmine.llm.kernels.arrays import owners
from reelmine.llm.kernels.words import text_bytes

UNDETERMINED = "und"
FEATURE_BITS = 12

# Lowercases ASCII letters and maps all other ASCII bytes to a space.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else ord(" ") for byte in range(256)
).lower()
_TOLERANCE = 0.01
# A text on the SVM margin (decision value 1) gets a confidence of 0.98.
_CONFIDENCE_SLOPE = 4.0


def has_letter(texts: pa.Array) -> np.ndarray:
    """Return a boolean mask of the texts that contain a Unicode letter."""
    return (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def ngram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed byte 2-, 3- and 4-gram relative frequencies.

    Only n-grams within a word and its surrounding spaces count, so formatting, digits and punctuation are ignored.
    """
    padded = pc.binary_join_element_wise(
        b" ", texts.cast(pa.binary()), b" ", b"", null_handling="replace"
    )
    data, offsets = text_bytes(padded)
    folded = data.translate(_CASE_FOLD_TABLE) + b"    "
    quads = np.ndarray(len(data), "<u4", folded, strides=(1,))
    is_letter = np.frombuffer(folded, np.uint8) != ord(" ")
    positions = np.flatnonzero(is_letter[1 : len(data) + 1])
    quads = quads[positions]
    row_bases = owners(np.searchsorted(positions, offsets)) << FEATURE_BITS
    idx4 = np.flatnonzero(is_letter[positions + 2])

    counts = np.zeros(len(texts) << FEATURE_BITS, np.float32)
    for ngrams, bases in (
        (quads & 0xFFFF, row_bases),
        (quads & 0xFFFFFF, row_bases),
        (quads[idx4], row_bases[idx4]),
    ):
        np.add.at(
            counts,
            bases + (ngrams * np.uint32(0x9E3779B1) >> 32 - FEATURE_BITS),
            np.float32(1),
        )
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_linear_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> np.ndarray:
    """Fit a linear SVM with class-balanced squared hinge loss and return its weights, with the bias last.

    Runs dual coordinate descent (Hsieh et al., 2008) until no projected gradient exceeds the tolerance.
    """
    signs = np.where(is_positive, 1, -1).astype(np.float32)
    signed_x = np.pad(features, ((0, 0), (0, 1)), constant_values=1) * signs[:, None]
    penalty_diag = (
        np.where(is_positive, is_positive.mean(), 1 - is_positive.mean()) / cost
    )
    hessian_diag = np.einsum("ij,ij->i", signed_x, signed_x) + penalty_diag
    weights = np.zeros(signed_x.shape[1])
    duals = np.zeros(len(signed_x))
    rng = np.random.default_rng(0)
    max_gradient = np.inf
    while max_gradient > _TOLERANCE:
        max_gradient = 0.0
        for row in rng.permutation(len(signed_x)):
            gradient = signed_x[row] @ weights - 1 + penalty_diag[row] * duals[row]
            if delta := max(-duals[row], -gradient / hessian_diag[row]):
                max_gradient = max(max_gradient, abs(gradient))
                duals[row] += delta
                weights += delta * signed_x[row]
    return weights


@dataclass(frozen=True)
class OneVersusOne:
    """One-vs-one classifier with a row of ``weights`` per pair of ``labels``, in ``combinations`` order.

    A positive decision value favours the first label of the pair.
    """

    labels: list[str]
    weights: np.ndarray

    def vote(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's most-voted label and its minimum pairwise confidence, which also breaks ties."""
        margins = (
            np.einsum("nf,mf->nm", features, self.weights[:, :-1]) + self.weights[:, -1]
        )
        pairwise_scores = np.ones((len(features), len(self.labels), len(self.labels)))
        for pair_idx, (first, second) in enumerate(
            combinations(range(len(self.labels)), 2)
        ):
            pairwise_scores[:, first, second] = (
                1 + np.tanh(_CONFIDENCE_SLOPE / 2 * margins[:, pair_idx])
            ) / 2
            pairwise_scores[:, second, first] = 1 - pairwise_scores[:, first, second]
        min_scores = pairwise_scores.min(axis=2)
        best_idx = np.argmax(
            2 * (pairwise_scores > 0.5).sum(axis=2) + min_scores, axis=1
        )
        return (
            np.array(self.labels, object)[best_idx],
            min_scores[np.arange(len(features)), best_idx],
        )


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical classifier that predicts the family, then the language or subfamily within it."""

    families: OneVersusOne
    languages: dict[str, "OneVersusOne | LanguageModel"]

    def vote(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted language and the product of the confidences at each level."""
        families, scores = self.families.vote(features)
        predicted = families.copy()
        for family in set(families):
            rows = np.flatnonzero(families == family)
            predicted[rows], confidences = self.languages[family].vote(features[rows])
            scores[rows] *= confidences
        return predicted, scores

    def predict(self, texts: pa.Array) -> dict:
        """Return the predicted language and confidence score for each text."""
        predicted = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            is_valid, (languages, confidences) = has_letter(texts), self.vote(
                ngram_features(texts)
            )
            predicted[is_valid], scores[is_valid] = (
                languages[is_valid],
                confidences[is_valid],
            )
        return {"lang_pred": predicted, "score": scores}
