"""Column expressions shared by the operators: features, hashed draws, binarisers, score math."""

from labelkit.functions.core import (
    FEATURES,
    binarize,
    binarize_coerce,
    binarize_leading_sign,
    binarize_strict,
    uniform,
)

__all__ = [
    "FEATURES",
    "binarize",
    "binarize_coerce",
    "binarize_leading_sign",
    "binarize_strict",
    "uniform",
]
