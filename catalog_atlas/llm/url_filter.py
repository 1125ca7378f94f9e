"""URL filter: listed rules first, then path templates learned from the pages the rules judge.

Each host has a tree of path templates. Segments that vary by form (numbers, hexadecimal
ids, dates) become a wildcard, and so do segments that too few of the pages under their
parent share. Sibling branches below which pages spread over the same templates in like
shares are merged, so that sparse branches borrow evidence. Pages that a rule blocks are the
labels. A template is rejected if its smoothed share of blocked pages among all its pages is
high: a few unknown pages between blocked ones go, and a small blocked section says nothing
about its neighbours.

A NULL url, or one without ``://``, has an empty host and path and is judged like any
other. Rows are judged by their URL alone; repeated rows get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_atlas.session import checkpointed

#: Path segments that a template tells apart. The rest of a longer path is one wildcard once all its pages are labelled or none is.
DEPTH = 4
#: A segment stays in the template if this share of its siblings' pages, and this many pages, have it.
MIN_SHARE, MIN_PAGES = 0.05, 3
#: Weight of the even prior, and the smoothed share of blocked pages from which a template is rejected.
PRIOR_PAGES, REJECT_FROM = 4.0, 0.8
#: A branch is merged with its siblings if at most this share of its pages lies on other templates than theirs.
MERGE_DISTANCE = 0.25
#: Segments that vary by form: numbers, dates, hexadecimal ids, with or without a file ending.
VARIABLE = r"^([0-9]+([-_.][0-9]+)*|[0-9a-fA-F-]{12,})(\.[a-z]{2,5})?$"
_LEVELS = [f"s{i}" for i in range(DEPTH)]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    raw = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(raw, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule (``host/path`` prefix) that fits the host or a domain above it; NULL if none fits."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def _segments(path: Column) -> Column:
    """The segments of a path, variable ones as ``*``."""
    return F.transform(F.array_remove(F.split(path, "/"), ""), lambda s: F.when(s.rlike(VARIABLE), "*").otherwise(s))


def template_tree(forms: DataFrame) -> DataFrame:
    """``host, form, template`` for every path form of a host.

    ``forms`` has one row per host and path form (``form`` an array of segments) with its
    number of ``pages`` and how many of them are ``labelled``. Level by level, rare segments
    under their parent become ``*``. Levels beyond ``DEPTH`` are told apart only under
    templates that labelled and unlabelled pages share.
    """
    tree = forms.select("host", "form", "pages", "labelled", F.array().cast("array<string>").alias("template"))
    ended, level = [], 0
    while level < DEPTH or not tree.isEmpty():
        node = tree.withColumn("_segment", F.coalesce(F.get("form", F.lit(level)), F.lit("")))
        children = node.groupBy("host", "template", "_segment").agg(F.sum("pages").alias("_own"))
        parents = node.groupBy("host", "template").agg(
            F.sum("pages").alias("_all"), (F.sum("labelled") % F.sum("pages") != 0).alias("_mixed"))
        frequent = (F.col("_own") >= MIN_PAGES) & (F.col("_own") >= MIN_SHARE * F.col("_all"))
        judged = children.join(parents, ["host", "template"]).select(
            "host", "template", "_segment", "_mixed", frequent.alias("_named"))
        rest = ~F.col("_mixed") & (F.size("form") > max(level, DEPTH)) if level >= DEPTH - 1 else F.lit(False)
        step = F.when(F.col("_segment") == "", F.array().cast("array<string>")).when(rest, F.array(F.lit("**"))).otherwise(
            F.array(F.when(F.col("_named"), F.col("_segment")).otherwise(F.lit("*"))))
        tree = checkpointed(node.join(judged, ["host", "template", "_segment"]).select(
            "host", "form", "pages", "labelled", F.concat("template", step).alias("template"), rest.alias("_rest")))
        level += 1
        if level >= DEPTH:
            over = F.col("_rest") | (F.size("form") <= level)
            ended.append(tree.where(over).select("host", "form", "template"))
            tree = tree.where(~over)
        tree = tree.drop("_rest")
    return reduce(DataFrame.union, ended)


def template_verdicts(templates: DataFrame) -> DataFrame:
    """``host, template, purity, rejected`` from ``host, template, pages, blocked``.

    A branch is a template's segment at one place, its siblings have the same segments before
    it. What follows the segment tells how the branch's pages spread. Branches that spread like
    all siblings together are added up, and each template takes its largest such sum.
    """
    spots = F.sequence(F.lit(0), F.greatest(F.size("template") - 1, F.lit(0)))
    branches = templates.withColumn("_spot", F.explode(spots)).select(
        "*", F.slice("template", 1, F.col("_spot")).alias("_before"), F.get("template", F.col("_spot")).alias("_segment"),
        F.slice("template", F.col("_spot") + 2, F.greatest(F.size("template"), F.lit(1))).alias("_after"))
    siblings, branch = ["host", "_spot", "_before"], ["host", "_spot", "_before", "_segment"]
    together = branches.groupBy(*siblings, "_after").agg(F.sum("pages").alias("_there"))
    whole = together.groupBy(*siblings).agg(F.sum("_there").alias("_all"))
    own = branches.groupBy(*branch).agg(F.sum("pages").alias("_own"))
    # Segments can be NULL for the empty path alone, which has no siblings to merge with.
    shared = F.sum(F.least(F.col("pages") / F.col("_own"), F.col("_there") / F.col("_all")))
    alike = (branches.join(own, branch).join(together, [*siblings, "_after"]).join(whole, siblings)
             .groupBy(*branch).agg(shared.alias("_shared")).where(F.col("_shared") >= 1 - MERGE_DISTANCE))
    merging = branches.join(alike.drop("_shared"), branch)
    sums = merging.groupBy(*siblings, "_after").agg(F.sum("pages").alias("_pages"), F.sum("blocked").alias("_blocked"))
    merged = merging.join(sums, [*siblings, "_after"]).groupBy("host", "template").agg(
        F.max(F.struct("_pages", "_blocked")).alias("_merged"))
    blocked, pages = F.coalesce("_merged._blocked", "blocked"), F.coalesce("_merged._pages", "pages")
    purity = (blocked + PRIOR_PAGES / 2) / (pages + PRIOR_PAGES)
    return templates.join(merged, ["host", "template"], "left").select(
        "host", "template", purity.alias("purity"), (purity >= REJECT_FROM).alias("rejected"))


def judge_urls(pages: DataFrame, page_id: str, url: str, rules: Mapping[str, str]) -> DataFrame:
    """``page_id, host, path, rule, template, purity, verdict`` of every row.

    ``rules`` maps ``host/path`` prefixes to ``allow`` or ``block``.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None
    listed = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path")).withColumn(
        "rule", rule_for(F.col("host"), F.col("path"), rules)).withColumn("form", _segments(F.col("path")))
    judged = checkpointed(listed.withColumn("_listed", verdicts[F.col("rule")] if rules else F.lit(None).cast("string")))
    forms = checkpointed(judged.groupBy("host", "form").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("_listed") == "block").alias("blocked"),
        F.count("_listed").alias("labelled")))
    tree = template_tree(forms)
    templates = forms.join(tree, ["host", "form"]).groupBy("host", "template").agg(
        F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked"))
    learned = tree.join(template_verdicts(checkpointed(templates)), ["host", "template"])
    learned = learned.select("host", "form", F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "purity", "rejected")
    verdict = F.coalesce(F.col("_listed"), F.when(F.col("rejected"), "block").otherwise("allow"))
    return judged.join(learned, ["host", "form"]).select(
        "page_id", "host", "path", "rule", "template", "purity", verdict.alias("verdict"))
