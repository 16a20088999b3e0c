"""Scalar quantization of unit vectors, used to prune most candidate pairs with no false negatives.

A code is one byte bounding the quantization error, followed by four bits per component.
By the triangle inequality, two vectors are at least as far apart as their codes, minus both error bounds.
"""

import math

import numpy as np

_LEVELS = 7
_ERROR_STEP = 1 / 128
_ROUNDING_TOLERANCE = 1e-9


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def encode(unit_vectors: np.ndarray) -> np.ndarray:
    """Quantize each unit vector into a row of bytes."""
    quantized = np.rint(
        unit_vectors * (_LEVELS / np.abs(unit_vectors).max(axis=1, keepdims=True))
    )
    errors = np.ceil(
        np.linalg.norm(_normalize_vectors(quantized) - unit_vectors, axis=1)
        / _ERROR_STEP
    )
    nibbles = (
        np.pad(quantized, [(0, 0), (0, unit_vectors.shape[1] % 2)]) + _LEVELS
    ).astype(np.uint8)
    high, low = np.hsplit(nibbles, 2)
    return np.column_stack([errors.astype(np.uint8), high << 4 | low])


def _decode(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nibbles = np.hstack([codes[:, 1:] >> 4, codes[:, 1:] & 15])
    return _normalize_vectors(nibbles - float(_LEVELS)), codes[:, 0] * _ERROR_STEP


def may_be_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Return a mask of the ``left`` x ``right`` code pairs whose true cosine similarity may reach ``threshold``."""
    (left_vectors, left_errors), (right_vectors, right_errors) = _decode(left), _decode(
        right
    )
    max_distance = np.add.outer(
        left_errors + math.sqrt(max(2 - 2 * threshold, 0)), right_errors
    )
    return (
        left_vectors @ right_vectors.T
        >= 1 - _ROUNDING_TOLERANCE - max_distance * max_distance / 2
    )
