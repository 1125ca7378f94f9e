"""Group the spelling variants of a corpus: rare words one letter away from a frequent one.

Words are counted first, so all later work grows with the vocabulary. Two words within one
edit share their first or their second half: words meet only where a half agrees. In each
such group a position index holds one bit set for every place and letter, with a bit for each
word that has the letter there. A word is compared with the whole group at once: going through
its letters, one set tracks the words without an error so far and three more those with one
replaced, missing or additional letter, which read the index at the same, the previous or the
next place. Bits follow the words' frequency, so the lowest bit of the result is the form.

Groups beyond ``GROUP_WORDS`` words are split into parts that meet pair by pair, which bounds
every task and loses no pair. A NULL text has no words. Repeated rows count each time. An
empty table gives no words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_atlas.session import checkpointed, ship_with_tasks

#: Letters of Latin scripts; a word is a run of them that no letter extends.
LETTERS = r"A-Za-zÀ-ÿ"
GROUP_WORDS = 20_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, text: str, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n``: the words of all texts with A to Z in lower case, and how often each occurs."""
    words = F.regexp_extract_all(F.translate(F.col(text), _UPPER, _LOWER), F.lit(f"[{LETTERS}]{{{min_letters},}}+"), 0)
    return docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= min_count)


class PositionIndex:
    """Bit sets over a list of words by place and letter, and by length."""

    def __init__(self, words: list[str]):
        self.all = (1 << len(words)) - 1
        marks: dict = defaultdict(lambda: bytearray(len(words) // 8 + 1))
        for i, word in enumerate(words):
            byte, bit = i >> 3, 1 << (i & 7)
            for place, letter in enumerate(word):
                marks[place, letter][byte] |= bit
            marks[len(word)][byte] |= bit
        self.sets = {key: int.from_bytes(marked, "little") for key, marked in marks.items()}

    def near(self, word: str, half: int) -> tuple[int, int]:
        """The words exactly one edit away, and those that share the first ``half`` letters."""
        sets, size = self.sets, len(word)
        exact, replaced, missing, added, same_half = self.all, 0, 0, 0, 0
        for i, letter in enumerate(word):
            here = sets.get((i, letter), 0)
            added = (added | exact) & sets.get((i + 1, letter), 0)
            missing = missing & sets.get((i - 1, letter), 0) | exact
            replaced = replaced & here | exact & ~here
            exact &= here
            if i + 1 == half:
                same_half = exact
        found = (replaced & sets.get(size, 0) | missing & sets.get(size - 1, 0) | (added | exact) & sets.get(size + 1, 0))
        return found, same_half


def _halves(word: Column) -> Column:
    """The groups of a word. Words of ``size`` and ``size + 1`` letters meet in the groups of ``size``."""
    def groups(size: Column) -> list[Column]:
        half = F.floor(size / 2).cast("int")
        return [F.struct(size.alias("size"), F.lit(first).alias("first"), part.alias("half"))
                for first, part in ((True, F.substring(word, F.lit(1), half)), (False, F.right(word, size - half)))]

    return F.array(*groups(F.length(word)), *groups(F.length(word) - 1))


def _near_in_group(size: int, first: bool, words: list[str], counts: list[int], sides: list[int]) -> Iterator[tuple]:
    """``word, near words, best near word, its count`` for the words that ask, against those that are listed.

    ``sides`` has 1 for listed words, 2 for those that ask and 3 for both.
    """
    order = sorted(range(len(words)), key=lambda i: (-counts[i], words[i]))
    listed = [i for i in order if sides[i] & 1]
    index = PositionIndex([words[i] for i in listed])
    shorter = index.sets.get(size, 0)
    for i in order:
        if sides[i] & 2:
            found, same_half = index.near(words[i], size // 2)
            if len(words[i]) > size:
                found &= shorter  # two words of size + 1 letters meet in the groups of their own size
            if not first:
                found &= ~same_half  # these met in the group of the first half
            if found:
                best = listed[(found & -found).bit_length() - 1]
                yield words[i], found.bit_count(), words[best], counts[best]


def near_words(counts: DataFrame) -> DataFrame:
    """``word, n_near, best, best_n`` of every word with a near word; ``best`` is the most frequent one."""
    members = checkpointed(counts.select(F.explode(_halves(F.col("word"))).alias("group"), "word", "n"))
    # Only groups beyond the limit: at most four rows for every GROUP_WORDS words.
    large = members.groupBy("group").agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > GROUP_WORDS).select(
        "group", F.ceil(F.col("_size") / GROUP_WORDS).cast("int").alias("_parts"))
    parts = F.coalesce("_parts", F.lit(1))
    placed = members.join(large, "group", "left").select(
        "group", "word", "n", F.pmod(F.xxhash64("word"), parts).cast("int").alias("_own"),
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("_other"))
    both = F.when(F.col("_own") == F.col("_other"), F.array(F.lit(3))).otherwise(F.array(F.lit(1), F.lit(2)))
    sided = placed.withColumn("side", F.explode(both)).select(
        "group", F.when(F.col("side") == 2, F.col("_other")).otherwise(F.col("_own")).alias("_listed"),
        F.when(F.col("side") == 2, F.col("_own")).otherwise(F.col("_other")).alias("_asking"), "word", "n", "side")
    cells = sided.groupBy("group", "_listed", "_asking").agg(F.collect_list(F.struct("word", "n", "side")).alias("_w")).where(
        F.size("_w") > 1)
    ship_with_tasks(__name__)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = zip(*(column.to_pylist() for column in batch.columns))
            found = [row for group in groups for row in _near_in_group(*group)]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int64(), pa.string(), pa.int64()))],
                    ["word", "n_near", "best", "best_n"])

    found = cells.select("group.size", "group.first", F.col("_w.word").alias("words"), F.col("_w.n").alias("n"),
                         F.col("_w.side").alias("side")).mapInArrow(search, "word string, n_near long, best string, best_n long")
    best = F.min_by(F.struct("best", "best_n"), F.struct(-F.col("best_n"), "best"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("_b")).select("word", "n_near", "_b.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the forms of ``word, form`` lead to. Each round doubles the steps taken.

    A form is several times as frequent as its word, so that chains are short and have an end.
    """
    while True:
        roots = checkpointed(forms.select("word", F.col("form").alias("root")))
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        forms = roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("form"))


def variant_groups(counts: DataFrame, times_as_frequent: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``word, n``.

    ``n_near`` counts the words exactly one inserted, deleted or replaced letter away. The form
    is the most frequent of them (ties: the first in code-point order) if it is
    ``times_as_frequent`` as the word, else NULL. The root is where the forms end.
    """
    counts = checkpointed(counts.select("word", F.col("n").cast("long").alias("n")))
    near = counts.join(near_words(counts), "word", "left")
    is_form = F.col("best_n") >= times_as_frequent * F.col("n")
    judged = checkpointed(near.select(
        "word", F.when(is_form, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best_n")).alias("form_n")))
    return judged.join(_roots(judged.where("form IS NOT NULL").select("word", "form")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
