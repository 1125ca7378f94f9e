"""Quality rules: base counts and how far a text's character and word mix is from natural language.

Each language has a reference, the mean shares of character classes and of its most
common words over all documents in that language. A document is kept if its own shares
lie near one of the references by the Jensen-Shannon distance, whatever language it is
marked with. The most common words of languages that are not listed here are learned from
their documents, if there are ``REFERENCE_DOCUMENTS`` of them. Where a language has no
reference, or none is given, the nearest reference of any language still judges the
character classes, and word shares say nothing. Texts too short for stable shares get more
room, and very short ones are not judged on word shares at all. References are learned from
whole tables; one row per listed language reaches the driver.

NULL texts count as empty and fail the base rules. Rows are judged alone, so repeated
rows get the same verdict. Without any reference, only the base rules decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_atlas.llm.text import let, spaced, words
from catalog_atlas.session import checkpointed

#: The most common words of each language, as they appear in running text.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "with", "as", "be"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "im", "nicht"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "para"],
}
#: How many common words are learned for any other language, and from how many documents on it has a reference.
LEARNED_WORDS, REFERENCE_DOCUMENTS = 15, 100
#: Character classes; a number counts once, however many digits it has.
CHARACTER_CLASSES = (r"\p{Ll}", r"\p{Lu}", r"[\p{L}&&[^\p{Ll}\p{Lu}]]", r"\p{Nd}+", r"\s", r"[.,;:'’\"!?()-]",
                     r"[^\p{L}\p{Nd}\s.,;:'’\"!?()-]")
SYMBOLS = r"[#*$%&|<>]"

#: Repeated passages are windows of this many words.
WINDOW = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
#: Texts with fewer words than this are judged on character classes alone.
MIN_WORDS_FOR_SHARES = 50
#: Largest distance to the nearest reference, and the room added for short texts (over the root of the words).
MAX_CHARACTER_DISTANCE, MAX_WORD_DISTANCE, SHORT_TEXT_ROOM = 0.12, 0.25, 0.5


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Words that lie in a window of words which the same text holds twice or more.

    Windows are compared by hash. Only texts with a repeated window are looked at closely:
    their windows are sorted by hash, those equal to a neighbour are marked, and the words
    they cover are added up in text order.
    """
    def window_hashes(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - window, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(window)]))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        marked = let(ordered, lambda s: F.filter(s, lambda x, i: (x["h"] == F.get(s, i + 1)["h"])
                                                 | F.coalesce(x["h"] == F.get(s, i - 1)["h"], F.lit(False))))
        places = F.sort_array(F.transform(marked, lambda x: x["i"]))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(window)), F.lit(window))),
            F.lit(0), lambda total, x: total + x))

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found))

    enough = F.size(tokens) > window
    hashes = F.when(enough, F.transform(tokens, lambda w: F.xxhash64(w)))
    return F.coalesce(let(let(hashes, window_hashes), count), F.lit(0)).cast("long")


def _class_counts(text: Column) -> Column:
    return F.array(*[F.regexp_count(text, F.lit(pattern)).cast("double") for pattern in CHARACTER_CLASSES])


def _common_counts(tokens: Column) -> Column:
    """How often each common word of any language occurs in the tokens; the last number counts all others."""
    listed = sorted({w for group in COMMON_WORDS.values() for w in group})
    common = F.filter(F.transform(tokens, lambda w: F.lower(w)), lambda w: w.isin(listed))
    counts = let(common, lambda c: F.array(*[F.size(c) - F.size(F.array_remove(c, w)) for w in listed], F.size(tokens) - F.size(c)))
    return counts.cast("array<double>")


def learned_words(docs: DataFrame, text: str, language: str) -> DataFrame | None:
    """``language, own_words``: the most common words of each language without listed ones; None if there is none."""
    others = docs.where(~F.col(language).isin(*COMMON_WORDS)).select(F.col(language).alias("language"), F.col(text).alias("_text"))
    if others.select("language").isEmpty():
        return None
    counts = others.select("language", F.explode(words(F.col("_text"))).alias("_word")).groupBy(
        "language", F.lower("_word").alias("_word")).agg(F.count(F.lit(1)).alias("_n"))
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("_n"), "_word"))
    return checkpointed(counts.withColumn("_place", place).where(F.col("_place") <= LEARNED_WORDS).groupBy("language").agg(
        F.sort_array(F.collect_list("_word")).alias("own_words")))


def _own_counts(tokens: Column, own: Column) -> Column:
    """How often each word of ``own`` occurs in the tokens; the last number counts all others."""
    common = F.filter(F.transform(tokens, lambda w: F.lower(w)), lambda w: F.array_contains(own, w))
    counts = let(common, lambda c: F.concat(F.transform(own, lambda w: F.size(c) - F.size(F.array_remove(c, w))),
                                            F.array(F.size(tokens) - F.size(c))))
    return F.when(own.isNotNull(), counts.cast("array<double>"))


def measured(docs: DataFrame, text: str, kept: list[Column], learned: DataFrame | None = None) -> DataFrame:
    """The ``kept`` columns with the base counts and the character and word counts of each text.

    With ``learned`` words, ``own_counts`` are those of the words of the text's own ``language``.
    """
    base = docs.select(F.struct(*kept).alias("_kept"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    own = []
    if learned is not None:
        base = base.join(learned, F.col("_kept.language") == F.col("language"), "left").drop("language")
        own = [_own_counts(words(F.col("_text")), F.col("own_words")).alias("own_counts")]
    lines = F.filter(F.split(F.col("_text"), "\n"), lambda line: F.length(F.trim(spaced(line))) > 0)
    return base.select(
        "_kept.*",
        let(words(F.col("_text")), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"),
            _common_counts(w).alias("word_counts"))).alias("_words"),
        F.length(F.replace(spaced(F.col("_text")), F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        F.regexp_count(F.col("_text"), F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _class_counts(F.col("_text")).alias("class_counts"), *own,
    ).select("*", "_words.*").drop("_words")


def _shares(counts: Column) -> Column:
    return let(counts, lambda c: let(F.aggregate(c, F.lit(0.0), lambda a, x: a + x),
                                     lambda total: F.transform(c, lambda x: x / F.greatest(total, F.lit(1.0)))))


def language_references(features: DataFrame, language: str) -> dict[str, tuple[list[float], list[float]]]:
    """Mean character and word shares of each language that has common words, over all its documents.

    ``features`` comes from ``measured``. At most one row per language of ``COMMON_WORDS``.
    """
    def means(shares: str, size: int) -> Column:
        return F.array(*[F.avg(F.element_at(shares, i + 1)) for i in range(size)])

    n_words = len({w for group in COMMON_WORDS.values() for w in group}) + 1
    rows = (features.where(F.col(language).isin(*COMMON_WORDS) & (F.col("n_words") >= MIN_WORDS_FOR_SHARES))
            .select(language, _shares(F.col("class_counts")).alias("c"), _shares(F.col("word_counts")).alias("w"))
            .groupBy(language).agg(means("c", len(CHARACTER_CLASSES)).alias("c"), means("w", n_words).alias("w"))
            .orderBy(language).collect())
    return {r[language]: (r["c"], r["w"]) for r in rows}


def learned_references(features: DataFrame) -> DataFrame:
    """``language, own_characters, own_shares``: mean shares of each language with learned words."""
    def means(shares: str, size: int) -> Column:
        return F.filter(F.array(*[F.avg(F.get(shares, F.lit(i))) for i in range(size)]), lambda x: x.isNotNull())

    known = features.where(F.col("own_counts").isNotNull() & (F.col("n_words") >= MIN_WORDS_FOR_SHARES))
    return checkpointed(known.select("language", _shares(F.col("class_counts")).alias("c"), _shares(F.col("own_counts")).alias("w"))
                        .groupBy("language").agg(F.count(F.lit(1)).alias("_n"), means("c", len(CHARACTER_CLASSES)).alias("own_characters"),
                                                 means("w", LEARNED_WORDS + 1).alias("own_shares"))
                        .where(F.col("_n") >= REFERENCE_DOCUMENTS).drop("_n"))


def jensen_shannon(shares: Column, reference: list[float] | Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of an array of shares from those of a reference."""
    def part(p: Column, mean: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / mean)).otherwise(0.0)

    fixed = reference if isinstance(reference, Column) else F.array(*[F.lit(float(x)) for x in reference])
    terms = F.zip_with(shares, fixed, lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def judged(features: DataFrame, references: dict[str, tuple[list[float], list[float]]]) -> DataFrame:
    """Add ``base_failed``, the distances to the nearest reference, and ``kept``."""
    base = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)

    learned = "own_counts" in features.columns
    has_reference = F.coalesce(F.col("language").isin(*references), F.lit(False))
    if learned:
        features = features.join(learned_references(features), "language", "left")
        has_reference = has_reference | F.col("own_shares").isNotNull()

    def nearest(counts: str, which: int) -> Column:
        found = F.lit(None).cast("double")
        if references:
            found = let(_shares(F.col(counts)), lambda s: F.array_min(F.array(*[jensen_shannon(s, r[which]) for r in references.values()])))
        if learned:
            own, mean = [("class_counts", "own_characters"), ("own_counts", "own_shares")][which]
            found = F.least(found, F.when(F.col(mean).isNotNull(), jensen_shannon(_shares(F.col(own)), F.col(mean))))
        return F.coalesce(found, F.lit(0.0))

    room = F.lit(SHORT_TEXT_ROOM) / F.sqrt(F.greatest(F.col("n_words"), F.lit(1)))
    near_characters = F.col("character_distance") <= MAX_CHARACTER_DISTANCE + room
    near_words = (F.col("n_words") < MIN_WORDS_FOR_SHARES) | (F.col("word_distance") <= MAX_WORD_DISTANCE + room)
    return (features.withColumn("base_failed", base)
            .withColumn("character_distance", nearest("class_counts", 0))
            .withColumn("word_distance", nearest("word_counts", 1))
            .withColumn("kept", ~F.col("base_failed") & near_characters & (near_words | ~has_reference))
            .drop("own_counts", "own_characters", "own_shares"))


def quality_report(docs: DataFrame, doc_id: str, text: str, language: str) -> DataFrame:
    """The counts, distances and verdict of every document. Texts are read once."""
    features = checkpointed(measured(docs, text, [F.col(doc_id).alias("doc_id"), F.col(language).alias("language")],
                                     learned_words(docs, text, language)))
    return judged(features, language_references(features, "language")).drop("class_counts", "word_counts", "language")


def keep_good(docs: DataFrame, text: str, language: str) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they are.

    Texts are measured once and written beside their counts; they are never shuffled.
    """
    features = checkpointed(measured(docs, text, [F.struct("*").alias("_row"), F.col(language).alias("language")],
                                     learned_words(docs, text, language)))
    return judged(features, language_references(features, "language")).where("kept").select("_row.*")
