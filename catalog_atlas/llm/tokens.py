"""Byte-level BPE token ids at corpus speed.

Reads a vocabulary in the ``tokenizers`` JSON format and gives the ids that library
gives. Texts are cut where no token can reach across, between a character and a single
space or line break before another character, so that the ids of a word are computed
once and reused.
"""

from __future__ import annotations

import array
import json
import re
import zlib
from collections.abc import Callable, Iterator

#: How byte-level vocabularies of this family split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a task remembers; beyond that it forgets them all and starts anew.
REMEMBERED = 400_000

_WIDE_GAP = re.compile(r"\s\s")
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_of() -> dict[str, int]:
    """The byte that each character of a vocabulary entry stands for.

    Visible Latin-1 characters stand for themselves, the other bytes for U+0100 onwards.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def encoder(vocabulary: str) -> Callable[[str], bytes]:
    """A function from a text to its ids as little-endian unsigned 32-bit integers."""
    import tiktoken

    read = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in read["added_tokens"]}
    byte_of = _byte_of()
    ranks = {bytes(byte_of[c] for c in token): rank
             for token, rank in read["model"]["vocab"].items() if token not in special}
    bpe = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    class Ids(dict):
        def __init__(self, before: str):
            super().__init__()
            self.before = before

        def __missing__(self, word: str) -> bytes:
            if len(self) >= REMEMBERED:
                self.clear()
            found = array.array("I", bpe.encode_ordinary(self.before + word)).tobytes()
            if len(word) <= 64:
                self[word] = found
            return found

    plain, after_space = Ids(""), Ids(" ")
    line_break = plain["\n"]

    def line_ids(line: str) -> bytes:
        first, *others = line.split(" ")
        return plain[first] + b"".join(map(after_space.__getitem__, others))

    def encode(text: str) -> bytes:
        if any(token in text for token in special):
            return array.array("I", bpe.encode(text, allowed_special="all")).tobytes()
        if _WIDE_GAP.search(text):
            return b"".join(map(plain.__getitem__, _SAFE_CUT.split(text)))
        return line_break.join(map(line_ids, text.split("\n")))

    return encode


def pieces(ids: bytes, capacity: int) -> Iterator[tuple[int, int, int, int]]:
    """``(piece, start, length, crc32)`` of a document's ids; only the first piece may fall short of the capacity."""
    total = len(ids) // 4
    start, end = 0, (total - 1) % capacity + 1
    for piece in range(-(-total // capacity)):
        yield piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])
        start, end = end, end + capacity
