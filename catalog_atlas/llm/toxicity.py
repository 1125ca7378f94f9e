"""Toxicity scores: gradient-boosted trees over a few dense features, calibrated to probabilities.

The features are densities per word: terms of a lexicon, terms next to a second-person
pronoun, capitals, exclamation and question marks, and words spelled to dodge filters.
The lexicon starts from a short English list and grows by terms that labelled toxic
documents share and clean ones lack: whole words, and word beginnings, which catch
inflected and compound forms. A training document's own label never vouches for its terms.

Fitting uses at most ``sample_rows`` labelled documents, drawn by a hash of the id; scoring
covers every row and whole texts. Trees are fitted on most of the sample and an isotonic
regression on the rest turns their output into probabilities. NULL and empty texts have
zero features and get the score that fits them. With fewer than two classes among the
labels, every score is the share of toxic labels (0 without any label).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_atlas.session import checkpointed, ship_with_tasks

#: Common English insults, the part of the lexicon that needs no labels.
INSULTS = ("idiot", "idiots", "moron", "morons", "stupid", "loser", "losers", "scum", "trash", "garbage", "pathetic",
           "worthless", "disgusting", "clown", "clowns", "dumb", "fool", "jerk", "creep", "filth", "vermin", "bastard")
#: Second-person pronouns of the languages covered.
YOU = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros".split())
#: Signs and digits that stand in for letters.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
FEATURES = ["listed", "learned", "distinct", "near_you", "capitals", "marks", "obfuscated"]

#: Lengths of the word beginnings that may enter the lexicon.
STEMS = (5, 6)
#: A learned term is in this many toxic documents besides the one at hand, and is so many times likelier there.
MIN_TOXIC_DOCS, MIN_ODDS = 3, 20.0
#: Words whose marks a task remembers; beyond that it forgets them all and starts anew.
REMEMBERED = 400_000
_TOKEN = re.compile(r"[^\W_]+(?:[*@$!'’][^\W_]+)*")
_MIXED = re.compile(r"[^\W\d_][\d*@$!]+[^\W\d_]")

Lexicon = dict[str, tuple[int, int]]


def terms_of(word: str) -> list[str]:
    """A word and its beginnings, marked as such."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) >= n)]


class WordMarks(dict):
    """For each word whether it is an insult, matches the learned lexicon, and is spelled to dodge filters.

    ``own`` is the label of a document whose terms were counted, else None. Words are
    judged once and remembered.
    """

    def __init__(self, lexicon: tuple[Lexicon, int, int], own: int | None):
        super().__init__()
        counts, toxic_docs, clean_docs = lexicon

        def passes(toxic: int, clean: int) -> bool:
            odds = ((toxic + 0.5) / (toxic_docs + 1)) / ((clean + 0.5) / (clean_docs + 1))
            return toxic >= MIN_TOXIC_DOCS and odds >= MIN_ODDS

        self.learned = {term for term, (toxic, clean) in counts.items() if passes(toxic - (own == 1), clean - (own == 0))}

    def __missing__(self, word: str) -> tuple[bool, bool, bool]:
        mixed = bool(_MIXED.search(word))
        plain = word.translate(LOOKALIKES) if mixed else word
        marks = plain in INSULTS, not self.learned.isdisjoint(terms_of(plain)), mixed
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) <= 64:
            self[word] = marks
        return marks


def features_of(text: str | None, known: WordMarks) -> tuple[float, ...]:
    """The values of ``FEATURES``."""
    tokens = _TOKEN.findall(text or "")
    if not tokens:
        return (0.0,) * len(FEATURES)
    words = [t.lower() for t in tokens]
    marks = [known[word] for word in words]
    hits = [i for i, (listed, learned, _) in enumerate(marks) if listed or learned]
    near = sum(1 for i in hits if not YOU.isdisjoint(words[max(0, i - 3):i + 4]))
    n = len(words)
    return (
        sum(marks[i][0] for i in hits) / n, sum(marks[i][1] for i in hits) / n, min(10, len({words[i] for i in hits})),
        near / n, sum(t.isupper() and len(t) > 1 for t in tokens) / n, (text.count("!") + text.count("?")) / n,
        len({word for word, (_, _, mixed) in zip(words, marks) if mixed}) / n)


def learn_lexicon(labelled: DataFrame) -> tuple[Lexicon, int, int]:
    """Terms with their numbers of toxic and clean documents, and how many of each there are.

    ``labelled`` has ``text`` and ``label`` and is a sample of bounded size. All its terms
    that could ever pass are returned.
    """
    ship_with_tasks(__name__)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label")):
                found = {t for w in set(_TOKEN.findall((text.as_py() or "").lower())) for t in terms_of(w)}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.string()), pa.array([label.as_py()] * len(found), pa.int32())], ["term", "label"])

    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counts = labelled.select("text", "label").mapInArrow(terms, "term string, label int").groupBy("term").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    odds = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.greatest(F.col("clean") - 1, F.lit(0)) + 0.5) / (clean + 1))
    rows = counts.where((F.col("toxic") >= MIN_TOXIC_DOCS) & (odds >= MIN_ODDS)).collect()
    return {r["term"]: (r["toxic"], r["clean"]) for r in rows}, toxic, clean


def with_features(docs: DataFrame, text: str, own: Column, lexicon: tuple[Lexicon, int, int]) -> DataFrame:
    """Add ``features``; ``own`` is the label of documents that the lexicon was learned from."""
    ship_with_tasks(__name__)
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)  # terms of a bounded sample

    known: dict[int | None, WordMarks] = {}  # filled in each task

    def marks(label: float) -> WordMarks:
        own = None if pd.isna(label) else int(label)
        if own not in known:
            known[own] = WordMarks(shared.value, own)
        return known[own]

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series, labels: pd.Series) -> pd.Series:
        return pd.Series([list(features_of(t, marks(o))) for t, o in zip(texts, labels)], dtype=object)

    return docs.withColumn("features", measured(F.col(text), own))


def score_toxicity(docs: DataFrame, doc_id: str, text: str, labels: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """``doc_id, score`` of every row of ``docs``; ``labels`` has ``doc_id`` and ``label`` (0 or 1) to learn from."""
    known = labels.where(F.col("label").isin(0, 1)).select(F.col("doc_id").alias("_id"), F.col("label").cast("int").alias("label"))
    share = sample_rows / max(1, known.count())
    drawn = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < share * 1_000_000).dropDuplicates(["_id"])
    sample = checkpointed(docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).join(drawn, "_id"))
    lexicon = learn_lexicon(sample)
    scored = checkpointed(with_features(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", F.lit(None).cast("int"), lexicon).drop("text"))
    if not (lexicon[1] and lexicon[2]):
        return scored.select("doc_id", F.lit(float(lexicon[1] > 0)).alias("score"))

    vector = VectorAssembler(inputCols=FEATURES, outputCol="vector")

    def vectors(rows: DataFrame) -> DataFrame:
        return vector.transform(rows.select("*", *[F.get("features", F.lit(i)).alias(f) for i, f in enumerate(FEATURES)]))

    training = checkpointed(with_features(sample, "text", F.col("label"), lexicon).drop("text"))
    fold = F.pmod(F.xxhash64("_id", F.lit("fold")), F.lit(4))
    calibration = training.where(fold == 0)
    if calibration.select("label").distinct().count() < 2:
        calibration = training
    # Few partitions: the sample is bounded, and every tree level is a job.
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit(
        vectors(training.where(fold != 0)).coalesce(2))

    def margin(rows: DataFrame) -> DataFrame:
        return trees.transform(vectors(rows)).withColumn("margin", F.get(vector_to_array("probability"), F.lit(1)))

    isotonic = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="score").fit(margin(calibration))
    return isotonic.transform(margin(scored)).select("doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))
