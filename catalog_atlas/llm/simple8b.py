"""Simple-8b: several small integers in each 64-bit word.

The top four bits of a word select how many integers it holds and how many bits each has;
the integers follow from the lowest bits up. Coding takes the fullest word that fits each
time. An integer beyond 60 bits is an escape: its word holds a place in a list of whole
64-bit integers. Integers are coded in blocks of fixed length, so that a block can be read
alone, and all words with the same selector are decoded at once.
"""

from __future__ import annotations

import numpy as np

#: Integers in a word by selector, and the bits of each. Selector 0 is an escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
#: Integers in each block but the last.
BLOCK = 4096

_PAYLOAD = np.uint64((1 << 60) - 1)


def _selectors(values: np.ndarray) -> np.ndarray:
    """For each place, the selector of the fullest word that can start there; one row per block."""
    blocks = -(-len(values) // BLOCK)
    # How many selectors are too narrow for each integer; zeros after a block, so that words end there.
    narrow = np.zeros((blocks, BLOCK + COUNTS.max()), np.uint8)
    filled = np.zeros(blocks * BLOCK, np.uint8)
    filled[:len(values)] = np.searchsorted(np.uint64(1) << BITS[1:].astype(np.uint64), values, side="right")
    narrow[:, :BLOCK] = filled.reshape(blocks, BLOCK)
    out = np.zeros((blocks, BLOCK), np.uint8)
    widest, reach = narrow, 1  # the most among the next `reach` integers
    for selector in range(len(COUNTS) - 1, 0, -1):
        count = int(COUNTS[selector])
        while 2 * reach <= count:
            widest = np.maximum(widest[:, :-reach], widest[:, reach:])
            reach *= 2
        most = np.maximum(widest[:, :BLOCK], widest[:, count - reach:][:, :BLOCK])
        out[most < selector] = selector
    return out.reshape(-1)[:len(values)]


def encode(values: np.ndarray, escapes_before: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of unsigned 64-bit integers, the number of words in each block, and the escaped integers.

    ``escapes_before`` is the length of the escape list that these will be added to.
    """
    values = np.ascontiguousarray(values, np.uint64)
    selectors = _selectors(values)
    is_start = np.zeros(len(values), bool)
    at = np.arange(0, len(values), BLOCK)
    block_end = np.minimum(at + BLOCK, len(values))
    while len(at):  # all blocks advance side by side, one word each time
        is_start[at] = True
        at = at + COUNTS[selectors[at]]
        at, block_end = at[at < block_end], block_end[at < block_end]
    start = np.flatnonzero(is_start)
    chosen = selectors[start]
    words = np.zeros(len(start), np.uint64)
    end = np.minimum((start // BLOCK + 1) * BLOCK, len(values))
    padded = np.append(values, np.zeros(COUNTS.max(), np.uint64))
    for selector in range(1, len(COUNTS)):
        rows = np.flatnonzero(chosen == selector)
        at, stop = start[rows], end[rows]
        word = np.full(len(rows), selector << 60, np.uint64)
        for i in range(COUNTS[selector] if len(rows) else 0):
            word |= np.where(at + i < stop, padded[at + i], np.uint64(0)) << np.uint64(i * BITS[selector])
        words[rows] = word
    escaped = chosen == 0
    words[escaped] = np.arange(escapes_before, escapes_before + escaped.sum(), dtype=np.uint64)
    return words, np.bincount(start // BLOCK, minlength=-(-len(values) // BLOCK)), values[start[escaped]]


def decode(words: np.ndarray, words_in_block: np.ndarray, n: int, escapes: np.ndarray) -> np.ndarray:
    """The ``n`` integers of consecutive blocks; ``escapes`` is the whole escape list."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    block = np.repeat(np.arange(len(words_in_block)), words_in_block)
    before = np.cumsum(counts) - counts
    first_word = np.cumsum(words_in_block) - words_in_block
    start = before - before[first_word[block]] + block * BLOCK
    end = np.minimum((block + 1) * BLOCK, n)
    out = np.zeros(n, np.uint64)
    for selector in range(1, len(COUNTS)):
        rows = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << int(BITS[selector])) - 1)
        for i in range(COUNTS[selector] if len(rows) else 0):
            at = start[rows] + i
            inside = at < end[rows]
            out[at[inside]] = (words[rows[inside]] >> np.uint64(i * BITS[selector])) & mask
    escaped = selectors == 0
    out[start[escaped]] = escapes[words[escaped] & _PAYLOAD]
    return out
