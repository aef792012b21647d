"""URL verdicts from rules, and from trust and distrust spread over the links between hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.operators.joins import join_totals
from rentgrid.session import cut_lineage

#: (verdict, host and path): a rule holds for its host and all subdomains, below its path.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Share of a host's score that its links pass on.
DAMPING = 0.85
#: Scores are settled when less than this share of the seeds' total still moves.
SETTLED = 1e-6
#: Links and scores in a task: a small graph has few tasks in each of the many steps.
TASK_ROWS = 100_000
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """(rule, verdict) of the longest rule that fits; null if none does."""
    tests = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        site, slash, below = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + below)
        tests.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*tests)


def host_links(pages: DataFrame, html_col: str) -> DataFrame:
    """Links between hosts with their counts: from the pages' HTML, and from hosts to their parents.

    A host belongs to the nearest listed domain above it, which counts as one link each way.
    """
    links = pages.select("host", F.explode(F.regexp_extract_all(html_col, F.lit(LINK), 1)).alias("to"))
    links = links.select("host", F.translate("to", UPPER, LOWER).alias("to")).groupBy("host", "to").agg(F.count("*").alias("links"))
    hosts = pages.select("host").filter("host <> ''").distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(2), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    parents = hosts.filter(F.size(labels) > 1).select("host", F.posexplode(above).alias("level", "to"))
    parents = parents.join(hosts.withColumnRenamed("host", "to"), "to").groupBy("host").agg(F.min_by("to", "level").alias("to"))
    both = parents.unionByName(parents.select(F.col("to").alias("host"), F.col("host").alias("to"))).withColumn("links", F.lit(1).cast("long"))
    return links.filter("host <> to and host <> ''").unionByName(both).groupBy("host", "to").agg(F.sum("links").alias("links"))


def spread_trust(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, steps: int | None = None) -> DataFrame:
    """Personalised PageRank from ``seeds`` (``host``, ``trust``, ``distrust``).

    Each kind starts from the seeds' shares of its total, so that a large trusted site does not
    outweigh many small blocked ones. Trust follows the links; distrust runs against them, to the
    hosts that link to blocked ones.
    Scores travel until they are settled and reach no further host, or over ``steps`` links if given.
    """
    backwards = links.select(F.col("to").alias("host"), F.col("host").alias("to"), "links", F.lit("distrust").alias("kind"))
    ways = links.withColumn("kind", F.lit("trust")).unionByName(backwards)
    share = ways.groupBy("host", "kind").agg(F.sum("links").alias("all"))
    ways = cut_lineage(join_totals(ways, share, ["host", "kind"]).select("host", "kind", "to", (damping * F.col("links") / F.col("all")).alias("share")))
    kinds = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).cast("double").alias("score")) for k in ("trust", "distrust")]))
    scores = cut_lineage(seeds.select("host", kinds.alias("k")).select("host", "k.*").filter("score > 0"))
    total = F.broadcast(scores.groupBy("kind").agg(F.sum("score").alias("total")))  # two rows
    scores = scores.join(total, "kind").select("host", "kind", (F.col("score") / F.col("total")).alias("score")).withColumn("moving", F.col("score"))
    size = F.count("*").alias("hosts"), F.coalesce(F.sum("moving"), F.lit(0.0)).alias("moving")
    before = start = scores.agg(*size).first()
    tasks = (ways.count() + start.hosts) // TASK_ROWS + 1
    ways, scores = cut_lineage(ways.coalesce(tasks)), scores.coalesce(tasks)
    step = 0
    while before.moving > 0 and step != steps:
        passed = join_totals(ways, scores.filter("moving > 0").select("host", "kind", "moving"), ["host", "kind"])
        passed = passed.select(F.col("to").alias("host"), "kind", (F.col("moving") * F.col("share")).alias("moving"))
        both = scores.select("host", "kind", "score", F.lit(0.0).alias("moving")).unionByName(passed.select("host", "kind", F.col("moving").alias("score"), "moving"))
        scores = cut_lineage(both.groupBy("host", "kind").agg(F.sum("score").alias("score"), F.sum("moving").alias("moving")).coalesce(tasks))
        now = scores.agg(*size).first()
        step += 1
        if steps is None and now.hosts == before.hosts and now.moving < SETTLED * start.moving:
            break
        before = now
    return scores.groupBy("host").agg(*[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")])


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` for every row.

    The longest rule that fits a URL decides. Pages that the rules allow or block are the seeds of
    trust and distrust; a page without a rule is blocked if its host has more distrust than trust.
    A null URL, or one without ``://``, has an empty host and path, no rule, and is allowed. Null
    HTML has no links. Other columns are ignored; repeated rows repeat their result.
    """
    host, path = url_parts(F.col(url_col))
    rows = pages.select(F.col(id_col), F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"), F.col(html_col).alias("html"))
    rows = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    seeds = rows.groupBy("host").agg(F.count_if(F.col("found.verdict") == "allow").alias("trust"), F.count_if(F.col("found.verdict") == "block").alias("distrust"))
    scores = spread_trust(host_links(rows, "html"), seeds)
    judged = join_totals(rows.drop("html"), scores, ["host"], "left")
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    more = distrust > trust * (1 + SETTLED)  # scores are no more exact than that
    verdict = F.coalesce("found.verdict", F.when(more, "block").otherwise("allow"))
    return judged.select(id_col, "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), trust.alias("trust"), distrust.alias("distrust"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule and verdict for every crawled page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
