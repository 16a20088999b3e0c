"""Exact integer matrix multiplication, using floating-point BLAS for speed.

A float64 represents every integer below 2**53 exactly. Both operands are split into *limbs* small
enough that their dot products stay below this limit in any summation order. The limb products are
then shifted and summed as integers. Results are therefore identical on every machine, including ties.
"""

import numpy as np

_EXACT_BITS = 53


def max_abs(values: np.ndarray) -> int:
    """Return the maximum absolute value in an integer array, or 0 if it is empty."""
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def _integer_type(bound: int) -> type:
    """Return int64 if it fits magnitudes up to ``bound``, otherwise ``object`` for arbitrary precision."""
    return np.int64 if bound < 1 << 63 else object


def _split_limbs(values: np.ndarray, bits: int) -> dict[int, np.ndarray]:
    """Split ``values`` into float64 limbs of ``bits`` bits, keyed by bit shift. The top limb is signed."""
    *lower_shifts, top_shift = range(0, max(max_abs(values).bit_length(), 1), bits)
    limbs = {shift: values >> shift & ((1 << bits) - 1) for shift in lower_shifts} | {
        top_shift: values >> top_shift
    }
    return {shift: limb.astype(np.float64) for shift, limb in limbs.items()}


def exact_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right`` for int64 matrices, optionally batched, without rounding or overflow."""
    inner_dim = left.shape[-1]
    bits = (_EXACT_BITS - inner_dim.bit_length()) // 2
    dtype = _integer_type(inner_dim * max_abs(left) * max_abs(right))
    right_limbs = _split_limbs(right, bits)
    return sum(
        (left_limb @ right_limb).astype(np.int64).astype(dtype, copy=False)
        << (left_shift + right_shift)
        for left_shift, left_limb in _split_limbs(left, bits).items()
        for right_shift, right_limb in right_limbs.items()
    )


def find_nearest(
    points: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and squared distance of the nearest candidate for each row of ``points``.

    Both inputs are int64 matrices, or equally sized batches of them. Ties resolve to the lowest index.
    """
    dtype = _integer_type(
        points.shape[-1] * (max_abs(points) + max_abs(candidates)) ** 2
    )

    def squared_norms(vectors: np.ndarray) -> np.ndarray:
        return (vectors.astype(dtype, copy=False) ** 2).sum(axis=-1)

    dot_products = exact_matmul(points, candidates.swapaxes(-1, -2)).astype(
        dtype, copy=False
    )
    partial_distances = squared_norms(candidates)[..., None, :] - 2 * dot_products
    nearest = partial_distances.argmin(axis=-1)
    return (
        nearest,
        squared_norms(points)
        + np.take_along_axis(partial_distances, nearest[..., None], -1)[..., 0],
    )
