"""Local alignment of two sequences of words (Smith and Waterman, 1981)."""

from typing import NamedTuple

import numpy as np

# Per-word match score, mismatch penalty and gap (insertion or deletion) penalty.
MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best alignment score and its word span ``[start, end)`` in the passage."""

    score: int
    start: int
    end: int


def align(
    query: np.ndarray, passage: np.ndarray, min_score: float = 1
) -> Alignment | None:
    """Return the best local alignment of ``query`` with ``passage``, or None if it scores below ``min_score``.

    Memory is linear in the passage length because the start is found by aligning backwards from the end.
    """
    if MATCH * np.count_nonzero(np.isin(query, passage)) < min_score:
        return None
    score, query_end, passage_end = _find_best_cell(query, passage)
    if score < min_score:
        return None
    _, _, span_length = _find_best_cell(
        query[:query_end][::-1], passage[:passage_end][::-1]
    )
    return Alignment(score, passage_end - span_length, passage_end)


def _find_best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score, row and column of the first highest-scoring cell in the scoring matrix.

    A cumulative maximum applies the gap penalties for a whole row in one vectorized step.
    """
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best_cell = (0, 0, 0)
    for row_idx, word in enumerate(query, start=1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_penalties) + gap_penalties
        col_idx = int(row.argmax())
        if row[col_idx] > best_cell[0]:
            best_cell = int(row[col_idx]), row_idx, col_idx
    return best_cell
