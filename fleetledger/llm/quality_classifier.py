"""Document quality scoring with a linear-chain conditional random field (CRF) that labels each line good or bad.

A line's emission score depends on its own features and those of the two adjacent lines, and transition weights
encourage adjacent lines to share a label. A document's score is the length-weighted mean of its lines'
marginal probabilities of being good.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetledger.llm.batches import (
    append_columns,
    sizes_to_offsets,
    to_list_array,
    offsets_to_segment_ids,
    mark_run_starts,
)
from fleetledger.llm.labels import sample_labelled_docs
from fleetledger.llm.line_features import FEATURES, extract_line_features

BAD, GOOD = 0, 1
# Clip standardized features so that an outlier unseen in training cannot dominate the other features.
_MAX_DEVIATIONS = 6
_MIN_SCALE = 0.01
# Beyond this emission score a label is effectively certain, and products of potentials would exceed float64 range.
_MAX_EVIDENCE = 100
_LEARNING_RATE = 0.1
# L2 penalty multiplier for the features of adjacent lines. Labels are document-level, so without it
# those features would look as predictive as the line's own.
_NEIGHBOUR_WEIGHT_PENALTY = 10


@dataclass(frozen=True)
class LineCrf:
    """A fitted CRF. The rows of `weights` apply to the features of the previous, current and next line."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 5_000,
        max_lines: int = 64,
        penalty: float = 1e-3,
        steps: int = 150,
    ) -> "LineCrf":
        """Train on `labels` (`doc_id`, `quality` 1 or 0); see `sample_labelled_docs` for invalid or conflicting labels.

        Samples up to `max_lines` lines from the middle of each of up to `max_documents` documents. Lines
        inherit their document's label, and documents are concatenated in random pairs so that the model also
        sees transitions between good and bad lines. If there are no labelled lines, all lines score 0.5.
        """

        def sample_lines(texts):
            lines = extract_line_features(texts)
            line_counts = np.bincount(lines.text, minlength=len(texts))
            sample_sizes = np.minimum(line_counts, max_lines)
            positions = (
                np.arange(len(lines.text))
                - (
                    sizes_to_offsets(line_counts)[:-1]
                    + (line_counts - sample_sizes) // 2
                )[lines.text]
            )
            sampled_features = lines.features[
                (positions >= 0) & (positions < max_lines)
            ]
            return [
                to_list_array(
                    sampled_features.ravel(),
                    sizes_to_offsets(sample_sizes) * len(FEATURES),
                ),
                sample_sizes,
            ]

        sample = sample_labelled_docs(docs, labels, "quality", max_documents)
        with_features = append_columns(
            sample,
            ["text"],
            sample_lines,
            "features array<float>, n_lines long",
            ["text"],
        )
        table = with_features.toArrow().sort_by("lot")
        doc_idx = offsets_to_segment_ids(sizes_to_offsets(table["n_lines"].to_numpy()))
        features = (
            table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(FEATURES))
        )
        return cls.fit_lines(
            features,
            table["label"].to_numpy()[doc_idx],
            mark_run_starts(doc_idx // 2),
            penalty,
            steps,
        )

    @classmethod
    def fit_lines(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        is_start: np.ndarray,
        penalty: float,
        steps: int,
    ):
        """Maximize the L2-regularized conditional likelihood of labelled sequences; `is_start` marks their first lines."""
        if not len(labels):
            return cls(
                np.zeros(len(FEATURES)),
                np.ones(len(FEATURES)),
                *_unpack_parameters(np.zeros(3 * len(FEATURES) + 5)),
            )
        centre = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), _MIN_SCALE)
        scaled = _standardize(features, centre, scale)
        inputs = np.hstack(
            [
                _lag(scaled, is_start),
                scaled,
                _lead(scaled, is_start),
                np.ones((len(scaled), 1)),
            ]
        )
        observed_counts = np.bincount(
            (2 * np.roll(labels, 1) + labels)[~is_start], minlength=4
        )
        l2_penalties = penalty * np.append(
            np.repeat(
                [_NEIGHBOUR_WEIGHT_PENALTY, 1, _NEIGHBOUR_WEIGHT_PENALTY], len(FEATURES)
            ),
            np.ones(5),
        )

        parameters, first_moment, second_moment = np.zeros((3, len(l2_penalties)))
        for step in range(1, steps + 1):
            emissions = np.einsum("lf,f->l", inputs, parameters[:-4])
            p_good, expected_counts = forward_backward(
                emissions, parameters[-4:].reshape(2, 2), is_start
            )
            nll_gradient = np.append(
                np.einsum("l,lf->f", p_good - labels, inputs),
                expected_counts.ravel() - observed_counts,
            )
            gradient = nll_gradient / len(labels) + l2_penalties * parameters
            # Adam (Kingma and Ba, 2015).
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.99 * second_moment + 0.01 * gradient**2
            parameters -= (
                _LEARNING_RATE
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
        return cls(centre, scale, *_unpack_parameters(parameters))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` (0 to 1) and `line_scores` (one per non-blank line), overwriting any columns with those names.

        Scores depend only on `text`, which is never truncated, so duplicate rows get the same score. Null and
        blank texts score 0, and empty input gives empty output.
        """
        return append_columns(
            docs, ["text"], self._score_texts, "score double, line_scores array<float>"
        )

    def _score_texts(self, texts: pa.Array) -> list:
        lines = extract_line_features(texts)
        is_start = mark_run_starts(lines.text)
        contributions = np.einsum(
            "lf,nf->ln",
            _standardize(lines.features, self.centre, self.scale),
            self.weights,
        )
        emissions = (
            _lag(contributions, is_start)[:, 0]
            + contributions[:, 1]
            + _lead(contributions, is_start)[:, 2]
            + self.bias
        )
        p_good, _ = forward_backward(emissions, self.transitions, is_start)
        good_bytes, total_bytes = (
            np.bincount(lines.text, lines.length * weight, len(texts))
            for weight in (p_good, 1)
        )
        offsets = np.searchsorted(lines.text, np.arange(len(texts) + 1))
        return [
            good_bytes / np.maximum(total_bytes, 1),
            to_list_array(p_good.astype(np.float32), offsets),
        ]


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's marginal probability of being GOOD, and the expected count of each transition.

    `emissions` is each line's log potential for GOOD relative to BAD, `transitions[a, b]` is the log potential
    of label b following label a, and `is_start` marks the first line of each sequence.
    """
    unary_potentials = np.stack(
        [
            np.ones(len(emissions)),
            np.exp(np.clip(emissions, -_MAX_EVIDENCE, _MAX_EVIDENCE)),
        ]
    )
    transition_potentials = np.exp(transitions)
    forward = _compute_messages(unary_potentials, transition_potentials, is_start)
    backward = _compute_messages(
        unary_potentials[:, ::-1], transition_potentials.T, np.roll(is_start, -1)[::-1]
    )[:, ::-1]
    beliefs = forward * backward / unary_potentials
    pair_beliefs = (
        forward[:, None, :-1]
        * transition_potentials[:, :, None]
        * backward[None, :, 1:]
    )
    return beliefs[GOOD] / beliefs.sum(axis=0), (
        pair_beliefs * (~is_start[1:] / pair_beliefs.sum(axis=(0, 1)))
    ).sum(axis=2)


def _compute_messages(
    unary_potentials: np.ndarray,
    transition_potentials: np.ndarray,
    is_start: np.ndarray,
) -> np.ndarray:
    """Compute forward messages: the relative weight of all label sequences up to each line, by final label.

    This is a prefix product of 2 x 2 matrices, vectorized across all lines by recursive doubling.
    """
    products = np.ascontiguousarray(
        np.where(is_start, 1, transition_potentials[:, :, None]) * unary_potentials
    )
    line_idx = np.arange(len(is_start))
    positions = line_idx - np.maximum.accumulate(np.where(is_start, line_idx, 0))
    stride = 1
    while stride <= positions.max(initial=0):
        combined = sum(
            products[:, label, None, :-stride] * products[None, label, :, stride:]
            for label in (BAD, GOOD)
        )
        np.divide(
            combined,
            combined.sum(axis=(0, 1)),
            out=products[:, :, stride:],
            where=positions[stride:] >= stride,
        )
        stride *= 2
    return products[0]


def _unpack_parameters(parameters: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    return (
        parameters[:-5].reshape(3, -1),
        float(parameters[-5]),
        parameters[-4:].reshape(2, 2),
    )


def _standardize(
    features: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    return np.clip((features - centre) / scale, -_MAX_DEVIATIONS, _MAX_DEVIATIONS)


def _lag(rows: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    return np.roll(rows, 1, axis=0) * ~is_start[:, None]


def _lead(rows: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    return np.roll(rows * ~is_start[:, None], -1, axis=0)
