"""URL filters: stated rules, and for all other pages the verdict of a tree of path templates.

The tree has a branch per host and path segment.  Children of a branch that
stand for single pages, such as article numbers, become one wildcard.  Which
do is decided from the distinct children, so it does not matter how often a
page was fetched.  Pages that a stated rule decides are the labelled examples,
each address once: a template's purity is the smoothed share of blocked ones
among them.  Branches of a host whose share does not differ from the host's
own by more than chance are merged and pool their examples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewlens.llm.documents import ASCII_LOWER, ASCII_UPPER, stored

#: (host and path, verdict); a rule holds for its host and all subdomains where the path starts like its own.
RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
#: So many distinct numbers or titles below the same branch of all hosts vary; so do so many names below one host's branch.
VALUES, NAMES = 10, 50
#: Segments of so many words and numbers are titles or keys, not names of sections.
TITLE_PARTS = 4


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with ASCII letters in lower case, and path; both empty for null and for URLs without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring_index(F.expr("substring(url, instr(url, '://') + 3)"), "#", 1)).otherwise("")
    rest = F.substring_index(F.coalesce(rest, F.lit("")), "?", 1)
    host = F.substring_index(rest, "/", 1)
    return F.translate(host, ASCII_UPPER, ASCII_LOWER), F.substring(rest, F.length(host) + 1, F.length(rest))


def stated_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule, _ in sorted(rules, key=lambda r: -len(r[0])):
        of, _, start = rule.partition("/")
        fits.append(F.when(((host == of) | host.endswith("." + of)) & path.startswith("/" + start), F.lit(rule)))
    return F.coalesce(*fits)


def judge(pages: DataFrame, rules=RULES, block_above: float = 0.5) -> DataFrame:
    """page_id, host, path, rule, verdict and purity (the template's smoothed share of blocked examples) of every page."""
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("rule", stated_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*(F.lit(x) for rule in rules for x in rule))
    ruled = ruled.withColumn("stated", verdicts[F.col("rule")])
    judged = ruled.join(template_purity(ruled), ["host", "path"], "left")
    return judged.select("page_id", "host", "path", "rule",
                         F.coalesce("stated", F.when(F.col("purity") > block_above, "block").otherwise("allow")).alias("verdict"), "purity")


def templates(paths: DataFrame) -> DataFrame:
    """``paths``, distinct by host and path, with their ``template``: the path with ``*`` for segments that vary.

    Numbers in the same surrounding text, and titles, are counted over all
    hosts, so hosts with few pages get the templates of the others.  Names are
    counted per host, as those of sections also differ between hosts.

    Whether a segment varies depends on the template before it.  All levels
    are decided together, from a first guess that numbers and titles vary, and
    again until no template changes.  That takes a few rounds however long
    paths are, and gives what deciding level by level would.
    """
    segments = F.split(F.expr("trim(TRAILING '/' FROM path)"), "/")
    guess = F.transform(F.slice(segments, F.lit(2), F.size(segments)), lambda segment, at: F.struct(
        at.alias("at"), segment.alias("segment"), F.when(_form(segment).isNotNull(), "*").otherwise(segment).alias("shown")))
    named = stored(paths.select("*", guess.alias("steps")))
    for _ in range(named.agg(F.max(F.size("steps"))).first()[0] or 0):
        named = stored(_generalised(named, paths.columns))
        if named.where(F.exists("steps", lambda step: step["moved"])).isEmpty():
            break
    return named.select(*paths.columns, F.array_join(F.transform("steps", lambda step: F.concat(F.lit("/"), step["shown"])), "").alias("template"))


def _generalised(named: DataFrame, columns: list[str]) -> DataFrame:
    """Decides anew which ``steps`` of each path are shown as ``*``, given what is shown before them; ``moved`` marks changes."""
    steps = F.transform("steps", lambda step: F.struct(
        step["at"].alias("at"), step["segment"].alias("segment"), step["shown"].alias("earlier"),
        F.xxhash64(F.slice("steps.shown", F.lit(1), step["at"])).alias("before")))
    rows = named.select(*columns, F.explode_outer(steps).alias("step")).select(*columns, "step.*").withColumn("form", _form(F.col("segment")))
    rows = _mark_varying(rows, F.col("form").isNotNull(), ["at", "before", "form"], VALUES, "value")
    rows = _mark_varying(rows, F.col("value").isNull(), ["host", "at", "before"], NAMES, "name")
    shown = F.when(F.coalesce("value", "name", F.lit(False)), "*").otherwise(F.col("segment"))
    step = F.when(F.col("at").isNotNull(), F.struct("at", "segment", shown.alias("shown"), (shown != F.col("earlier")).alias("moved")))
    return rows.groupBy(*columns).agg(F.sort_array(F.collect_list(step)).alias("steps"))


def _form(segment: Column) -> Column:
    """What segments that differ in their numbers share, one form for all titles, and null for names."""
    plain = F.regexp_replace(segment, "(%[0-9A-Fa-f]{2})+", "x")
    return (F.when(F.regexp_count(plain, F.lit(r"\p{L}+|[0-9]+")) >= TITLE_PARTS, "title")
            .when(plain.rlike("[0-9]"), F.regexp_replace(plain, "[0-9]+", "0")))


def _mark_varying(rows: DataFrame, among: Column, keys: list[str], fewest: int, mark: str, spread: int = 16) -> DataFrame:
    """Sets ``mark`` on the rows ``among`` which ``keys`` have ``fewest`` distinct segments; large keys are spread over tasks."""
    varying = rows.where(among).select(*keys, "segment").distinct().groupBy(*keys).count().where(F.col("count") >= fewest)
    varying = varying.select(*keys, F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("part"), F.lit(True).alias(mark))
    part = F.when(among, F.pmod(F.hash("host", "path"), F.lit(spread)))
    return rows.withColumn("part", part).join(varying, [*keys, "part"], "left").drop("part")


def template_purity(pages: DataFrame, weight: float = 5.0) -> DataFrame:
    """The share of blocked examples expected at each distinct host and path, by its template.

    ``stated`` is block, allow or null.  A template's own examples on a host are
    smoothed, with ``weight`` examples' worth, towards those of the same
    template on all hosts, and these towards the share among all examples.
    """
    examples = pages.select("host", "path", F.col("stated").isNotNull().cast("long").alias("n"),
                            F.coalesce(F.col("stated") == "block", F.lit(False)).cast("long").alias("blocked")).distinct()
    named = stored(templates(examples))
    rate = lambda prior: (F.col("blocked") + weight * prior) / (F.col("n") + weight)
    totals = [F.sum("n").alias("n"), F.sum("blocked").alias("blocked")]
    overall = named.agg(*totals).select(((F.col("blocked") + 1) / (F.col("n") + 2)).alias("overall"))
    everywhere = named.groupBy("template").agg(*totals).join(F.broadcast(overall)).select("template", rate(F.col("overall")).alias("everywhere"))
    own = named.groupBy("host", "template").agg(*totals)
    hosts = named.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("blocked").alias("host_blocked"))
    share = F.col("host_blocked") / F.greatest("host_n", F.lit(1))
    alike = F.abs(F.col("blocked") - F.col("n") * share) <= 2 * F.sqrt(F.col("n") * share * (1 - share)) + 0.5
    branches = own.join(hosts, "host").withColumn("merged", alike & (F.col("n") > 0))
    pooled = branches.where("merged").groupBy("host").agg(F.sum("n").alias("pool_n"), F.sum("blocked").alias("pool_blocked"))
    branches = (branches.join(pooled, "host", "left").withColumn("n", F.when(F.col("merged"), F.col("pool_n")).otherwise(F.col("n")))
                .withColumn("blocked", F.when(F.col("merged"), F.col("pool_blocked")).otherwise(F.col("blocked"))))
    scored = branches.join(everywhere, "template").select("host", "template", rate(F.col("everywhere")).alias("purity"))
    return named.join(scored, ["host", "template"]).select("host", "path", "purity")
