"""Envelope and smoothing of one evenly sampled signal, as NumPy arrays."""

from __future__ import annotations

import numpy as np


def envelope(signal: np.ndarray) -> np.ndarray:
    """The amplitude at each sample: the size of the analytic signal, whose negative frequencies are removed."""
    n = len(signal)
    weights = np.zeros(n)
    weights[:1] = 1
    weights[1:(n + 1) // 2] = 2
    if n % 2 == 0:
        weights[n // 2:n // 2 + 1] = 1
    return np.abs(np.fft.ifft(np.fft.fft(signal) * weights)) if n else signal


def hann_smooth(signal: np.ndarray, width: int) -> np.ndarray:
    """The weighted mean of ``width`` (odd) samples around each sample, by a Hann window; samples outside count as 0."""
    window = np.hanning(width)
    return np.convolve(signal, window / window.sum())[width // 2:width // 2 + len(signal)]
