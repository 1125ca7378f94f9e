"""Mix sources to target weights by hash thresholds.

Every document draws a ticket, the hash of its id. A source gives all documents a
whole number of times and, once more, those whose ticket lies below the source's
threshold. The threshold comes from histograms: words are summed by source and
ticket bucket, the bucket in which the budget runs out is found from running sums,
and only that bucket is split further, until it holds one ticket. Nothing is sorted
by document, and the same documents are taken on every run.

Rows with a NULL source form a source of their own. Documents that share an id share
a ticket and are taken or left together. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_atlas.operators.ordering import dense_position
from catalog_atlas.session import checkpointed

#: Bits of the ticket that one histogram resolves, and all bits of a ticket.
STEP_BITS, TICKET_BITS = 12, 60


def ticket(doc_id: Column) -> Column:
    """A document's draw, evenly spread over 0 .. 2**60 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), doc_id), 64 - TICKET_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """One row per source: ``source, source_size, target``.

    ``sizes`` has ``source`` and ``size``. Sources in code point order, NULL last, take
    the weights in turn. All targets together are ``share`` times the corpus; a target
    stops at ``limit`` times its source, and what is left over goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = dense_position(totals, [F.col("source").asc_nulls_last()], "_rank")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("_rank") % len(weights) + 1)
    sources = checkpointed(ranked.withColumn("_weight", turn).withColumn("_most", F.col("source_size") * limit))
    level = 0.0
    budget = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    while True:  # each pass fixes at least one more source at its limit, or ends
        full = F.col("_most") <= F.lit(level) * F.col("_weight")
        fixed, open_weight = sources.agg(
            F.coalesce(F.sum(F.when(full, F.col("_most"))), F.lit(0.0)),
            F.sum(F.when(~full, F.col("_weight"))),
        ).first()
        raised = (budget - fixed) / open_weight if open_weight else level
        if raised <= level:
            break
        level = raised
    target = F.least(F.col("_most"), F.lit(level) * F.col("_weight"))
    return sources.select("source", "source_size", target.cast("double").alias("target"))


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each source ``whole`` (times every document is taken) and ``threshold``.

    ``sizes`` has ``source``, ``size`` and ``ticket``. Documents with a ticket below the
    threshold are taken once more. The document on which the budget runs out is taken
    if that brings the source nearer to its target.
    """
    per_source = Window.partitionBy("source")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    edge = targets.withColumn("whole", whole.cast("long")).select(
        "*", (F.col("target") - F.col("whole") * F.col("source_size")).alias("_left"),
        F.lit(0).cast("long").alias("_prefix"))
    # `_prefix` names the bucket in which the budget runs out; `_left` is what remains on entering it.
    for used in range(0, TICKET_BITS, STEP_BITS):
        edge = checkpointed(edge)
        rest = TICKET_BITS - used - STEP_BITS
        bucket = F.shiftright(F.col("ticket"), rest)
        inside = edge.select(F.col("source").alias("_source"), "_prefix", "_left").where("_left > 0")
        histogram = (
            sizes.withColumn("_bucket", bucket)
            .join(inside, F.col("source").eqNullSafe(F.col("_source"))
                  & (F.shiftright(F.col("_bucket"), STEP_BITS) == F.col("_prefix")))
            .groupBy("source", "_bucket", "_left").agg(F.sum("size").alias("_words"), F.count(F.lit(1)).alias("_docs"))
        )
        # At most 2**STEP_BITS rows per source, whatever the number of documents.
        running = F.sum("_words").over(per_source.orderBy("_bucket")) - F.col("_words")
        crossing = (
            histogram.withColumn("_before", running)
            .where((F.col("_before") < F.col("_left")) & (F.col("_before") + F.col("_words") >= F.col("_left")))
            .groupBy("source").agg(F.min(F.struct("_bucket", "_before", "_words", "_docs")).alias("_at"))
            .select(F.col("source").alias("_source"), "_at.*")
        )
        edge = checkpointed(
            edge.drop("_bucket", "_before", "_words", "_docs")
            .join(crossing, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"))
        found = F.col("_bucket").isNotNull()
        last = rest == 0
        if last or not edge.where("_docs > 1").limit(1).count():
            nearer = (F.col("_before") + F.col("_words") - F.col("_left")) <= (F.col("_left") - F.col("_before"))
            end = F.col("_bucket") + F.when(nearer, 1).otherwise(0)
            return edge.select(
                "source", "source_size", "target", "whole",
                F.when(found, F.shiftleft(end, rest)).otherwise(0).cast("long").alias("threshold"))
        edge = edge.withColumn("_left", F.when(found, F.col("_left") - F.col("_before")).otherwise(0.0)).withColumn(
            "_prefix", F.coalesce(F.col("_bucket"), F.lit(0)))
    raise AssertionError("the last histogram resolves single tickets")


def times_taken(docs: DataFrame, plan: DataFrame, times: str) -> DataFrame:
    """``docs``, which has ``source`` and ``ticket``, with the number of times each is taken.

    The plan has one row per source; Spark broadcasts it when its size allows, and
    splits the hot sources of a shuffled join otherwise.
    """
    renamed = plan.withColumnRenamed("source", "_source")
    taken = F.col("whole") + F.when(F.col("ticket") < F.col("threshold"), 1).otherwise(0)
    return docs.join(renamed, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn(
        times, taken.cast("long"))


def mix_sizes(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
              limit: float = 2.0) -> DataFrame:
    """Plan a mix of ``source, size, ticket`` rows: one row per source with its threshold."""
    return thresholds(sizes, source_targets(sizes, weights, share, limit))


def mix(docs: DataFrame, size: Column, doc_id: Column, source: Column, weights: Sequence[float] = (3, 1, 2),
        share: float = 1.5, limit: float = 2.0) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it."""
    sizes = checkpointed(docs.select(source.alias("source"), size.alias("size"), ticket(doc_id).alias("ticket")))
    plan = mix_sizes(sizes, weights, share, limit)
    boxed = docs.select(F.struct("*").alias("_row"), source.alias("source"), ticket(doc_id).alias("ticket"))
    taken = times_taken(boxed, plan, "_times").where("_times > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("_row.*")
