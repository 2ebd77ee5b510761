"""Select fingerprints so that texts sharing a full window of words share a fingerprint.

Each window selects the minimum hash of its word k-grams (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Adjacent windows usually select the same hash, so few fingerprints are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from kilowatch.llm.ragged import (
    Ragged,
    byte_set,
    changes,
    hash_grams,
    hash_words,
    sliding_minimum,
)

# After lowercasing A-Z, words consist of digits, a-z and any non-ASCII bytes.
_WORD_BYTES = byte_set([*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)])


def hash_normalised_words(texts: pa.Array) -> Ragged:
    """Hash the words of each text, excluding ASCII punctuation and lowercasing A-Z."""
    return hash_words(Ragged.of_bytes(texts), _WORD_BYTES)


def winnow(word_hashes: Ragged, window: int, gram: int) -> tuple[np.ndarray, Ragged]:
    """Return the fingerprints and the start offsets of the consecutive windows that select each.

    A window shorter than ``gram`` is treated as a single k-gram.
    """
    gram = min(gram, window)
    window_starts = np.flatnonzero(word_hashes.room >= window)
    min_hashes = sliding_minimum(
        hash_grams(word_hashes.values, gram), window - gram + 1
    )[window_starts]
    run_starts = np.flatnonzero(changes(min_hashes, word_hashes.owners[window_starts]))
    return min_hashes[run_starts], Ragged(
        window_starts, np.append(run_starts, len(window_starts))
    )
