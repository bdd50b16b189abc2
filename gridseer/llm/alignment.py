"""Banded local alignment of two word sequences (Smith and Waterman, 1981)."""

from typing import NamedTuple

import numpy as np

# Score for a matching word, and penalty for a substitution, insertion or deletion.
MATCH, PENALTY = 2, 1


class Alignment(NamedTuple):
    """An alignment score and the text positions of the matched words, in ascending order."""

    score: int
    matched: list[int]


def banded_alignment(
    template: np.ndarray, text: np.ndarray, low: int, high: int
) -> Alignment:
    """Find the best local alignment, restricting template word ``i`` to text positions ``i + low`` to ``i + high``."""
    diagonals = np.arange(high - low + 1)
    text_indices = np.arange(len(template))[:, None] + low + diagonals
    in_bounds = (text_indices >= 0) & (text_indices < len(text))
    pair_scores = np.where(
        in_bounds
        & (text[np.clip(text_indices, 0, len(text) - 1)] == template[:, None]),
        MATCH,
        -PENALTY,
    )

    scores = np.zeros((len(template) + 1, len(diagonals) + 1), np.int64)
    for row, row_pair_scores in enumerate(pair_scores):
        best = np.maximum(
            np.maximum(scores[row, :-1] + row_pair_scores, scores[row, 1:] - PENALTY), 0
        )
        # Insertions shift the alignment to higher diagonals; a running maximum handles the whole row at once.
        scores[row + 1, :-1] = (
            np.maximum.accumulate(best + PENALTY * diagonals) - PENALTY * diagonals
        )

    matched_positions = []
    row, diagonal = np.unravel_index(scores.argmax(), scores.shape)
    while (score := scores[row, diagonal]) > 0:
        if score == scores[row - 1, diagonal] + pair_scores[row - 1, diagonal]:
            row -= 1
            if pair_scores[row, diagonal] == MATCH:
                matched_positions.append(int(text_indices[row, diagonal]))
        elif score == scores[row - 1, diagonal + 1] - PENALTY:
            row, diagonal = row - 1, diagonal + 1
        else:
            diagonal -= 1
    return Alignment(int(scores.max()), matched_positions[::-1])
