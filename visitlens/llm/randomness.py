"""Statistical tests for whether strings are drawn uniformly at random from their alphabet."""

import math
from collections.abc import Sequence
from string import digits

import numpy as np

from visitlens.llm.arrays import lengths_to_offsets, offsets_to_row_indices

# Letters in descending order of English frequency. Random tokens are uniform under any ordering,
# but this one skews natural words towards one end, which the tests detect even in short tokens.
_LOWERCASE_BY_FREQUENCY = "etaoinshrdlcumwfgypbvkjxqz"
_UPPERCASE_BY_FREQUENCY = _LOWERCASE_BY_FREQUENCY.upper()

# Alphabets commonly used for keys and tokens, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "lower case": _LOWERCASE_BY_FREQUENCY,
    "upper case": _UPPERCASE_BY_FREQUENCY,
    "base32": _UPPERCASE_BY_FREQUENCY + "234567",
    "base36": _LOWERCASE_BY_FREQUENCY + digits,
    "upper base36": _UPPERCASE_BY_FREQUENCY + digits,
    "letters": _LOWERCASE_BY_FREQUENCY + _UPPERCASE_BY_FREQUENCY,
    "base62": _LOWERCASE_BY_FREQUENCY + _UPPERCASE_BY_FREQUENCY + digits,
    "base64": _LOWERCASE_BY_FREQUENCY + _UPPERCASE_BY_FREQUENCY + digits + "+/",
    "base64url": _LOWERCASE_BY_FREQUENCY + _UPPERCASE_BY_FREQUENCY + digits + "-_",
    "mixed base64": _LOWERCASE_BY_FREQUENCY + _UPPERCASE_BY_FREQUENCY + digits + "+/-_",
}

_SYMBOL_TABLES = {
    name: bytes.maketrans(alphabet.encode(), bytes(range(len(alphabet))))
    for name, alphabet in ENCODINGS.items()
}


def infer_encoding(token: str) -> str:
    """Return the name of the smallest alphabet in ``ENCODINGS`` covering the token's characters."""
    return next(
        name for name, alphabet in ENCODINGS.items() if not token.strip(alphabet)
    )


def normal_sf(z: np.ndarray) -> np.ndarray:
    """Evaluate the standard normal survival function, P(Z > z), element-wise."""
    return np.array([math.erfc(value / math.sqrt(2)) / 2 for value in z.tolist()])


def _uniformity_p_values(
    symbols: np.ndarray, offsets: np.ndarray, base: int, num_bins: np.ndarray
) -> np.ndarray:
    """Compute chi-squared p-values, with the alphabet in ``num_bins[i]`` bins for token ``i``."""
    num_tokens = len(num_bins)
    lengths = np.diff(offsets)
    token_indices = offsets_to_row_indices(offsets)

    def count_per_bin(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        flat_indices = rows * base + values * num_bins[rows] // base
        return np.bincount(flat_indices.ravel(), minlength=num_tokens * base).reshape(
            num_tokens, base
        )

    bin_widths = count_per_bin(np.arange(num_tokens)[:, None], np.arange(base))
    scaled_squares = count_per_bin(token_indices, symbols) ** 2 / np.maximum(
        bin_widths, 1
    )
    statistic = scaled_squares.sum(axis=1) * base / lengths - lengths

    # The cube root of a chi-squared variable is approximately normal (Wilson and Hilferty, 1931).
    variance = 2 / (9 * (num_bins - 1))
    return normal_sf(
        (np.cbrt(statistic / (num_bins - 1)) - 1 + variance) / np.sqrt(variance)
    )


def battery(tokens: Sequence[bytes], encoding: str) -> np.ndarray:
    """Return three p-values per token of length two or more. Small values indicate non-randomness.

    - Uniformity: chi-squared tests over single symbols and over bins with an expected count of
      about four. Binning detects missing digits, capitals or rare letters in short tokens. Overly
      uniform tokens, such as a listing of the alphabet, also fail.
    - Runs: how often the token switches between the lower and upper half of the alphabet.
    - Serial correlation: how well each symbol's value predicts the next.
    """
    base = len(ENCODINGS[encoding])
    symbol_bytes = b"".join(tokens).translate(_SYMBOL_TABLES[encoding])
    symbols = np.frombuffer(symbol_bytes, np.uint8).astype(np.int64)
    lengths = np.array([len(token) for token in tokens])
    offsets = lengths_to_offsets(lengths)

    def autocorr_p_values(values: np.ndarray) -> np.ndarray:
        """Return two-sided lag-1 autocorrelation p-values for values with mean 0 and variance 1."""
        products = values * np.roll(values, -1)
        products[offsets[1:] - 1] = 0
        sums = np.add.reduceat(products, offsets[:-1])
        return 2 * normal_sf(np.abs(sums) / np.sqrt(lengths - 1))

    p_fine = _uniformity_p_values(symbols, offsets, base, np.full(len(tokens), base))
    p_coarse = _uniformity_p_values(
        symbols, offsets, base, num_bins := np.clip(lengths // 4, 2, base)
    )
    num_tests = np.where(num_bins == base, 2, 3)
    p_uniformity = np.minimum(
        1, num_tests * np.min([p_fine, 1 - p_fine, p_coarse], axis=0)
    )
    z_scores = (symbols - (base - 1) / 2) / math.sqrt((base**2 - 1) / 12)
    return np.column_stack(
        [
            p_uniformity,
            autocorr_p_values(np.sign(z_scores)),
            autocorr_p_values(z_scores),
        ]
    )


def fisher_combined_scores(p_values: np.ndarray) -> np.ndarray:
    """Combine each row's p-values with Fisher's method. Lower scores are more random.

    A cube-root transform makes the scores approximately normal.
    """
    return np.ceil(
        100 * np.cbrt(-2 * np.log(p_values.clip(1e-300)).sum(axis=1))
    ).astype(int)
