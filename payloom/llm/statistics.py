"""Per-text count statistics used by the quality rules and the quality classifier."""

import string

import numpy as np

from payloom.arrays import RaggedArray, find, mix64
from payloom.llm.texts import TextBuffer, hash_word_ngrams

SYMBOLS = "#*$%&|<>"
REPEAT_NGRAM_SIZE = 5

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_marks",
)

_CHARACTER_CLASSES = {
    "n_symbols": SYMBOLS.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_marks": bytes(set(string.punctuation.encode()) - set(SYMBOLS.encode())),
    # Every byte that starts a UTF-8 character, excluding ASCII whitespace.
    "word_chars": bytes(
        {*range(0x80), *range(0xC0, 0x100)} - set(string.whitespace.encode())
    ),
}


def compute_text_counts(
    texts: TextBuffer, word_hashes: RaggedArray
) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_COLUMNS`` of each text, given its word hashes.

    ``word_chars`` counts code points, ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by any
    5-gram that occurs more than once in the text. Uppercase letters, digits and punctuation are
    counted for ASCII only.
    """
    byte_counts = np.stack([np.bincount(text, minlength=256) for text in texts.content])
    counts = {
        name: byte_counts[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _CHARACTER_CLASSES.items()
    }
    line_hashes = texts.lines().hashes()
    counts |= {
        "n_words": word_hashes.lengths,
        "n_lines": line_hashes.lengths,
        "n_dup_lines": line_hashes.lengths - line_hashes.counted()[0].lengths,
        "n_repeat_words": _count_repeated_words(word_hashes),
    }
    return {name: counts[name] for name in COUNT_COLUMNS}


def _count_repeated_words(word_hashes: RaggedArray) -> np.ndarray:
    ngrams = hash_word_ngrams(word_hashes, REPEAT_NGRAM_SIZE)
    keys = ngrams.values + np.repeat(mix64(np.arange(len(ngrams))), ngrams.lengths)
    sorted_keys = np.sort(keys)
    positions, _ = find(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]], keys)
    row_indices = ngrams.owners[positions]
    # Each repeated n-gram contributes the words up to the next one, capped at the n-gram size.
    padded_positions = positions + REPEAT_NGRAM_SIZE * row_indices
    word_counts = np.minimum(
        np.diff(padded_positions, append=np.iinfo(np.int64).max), REPEAT_NGRAM_SIZE
    )
    return np.bincount(row_indices, word_counts, len(word_hashes)).astype(np.int64)
