"""Allow or block URLs by host and path rules, and the rest by a ratio of character models.

URLs that a rule decides teach two character models, one of allowed and one of
blocked URLs.  Each is a variable-order Markov model: the probability of a
character after the ORDER - 1 characters before it, smoothed by absolute
discounting with the model of the next shorter context, down to a uniform one.
A URL that no rule fits is judged by its mean log-likelihood difference per
character.  The limit is calibrated on a fifth of the ruled URLs that the
models have not seen.

Everything is DataFrame operations; the model is a table of character runs and
is joined by key, never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: (host and path, verdict).  A rule fits its host and all subdomains if the URL's path starts with the rule's path.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
ORDER = 5
DISCOUNT = 0.5
#: Characters that the uniform model at the end of the smoothing chain gives equal shares.
ALPHABET = 256
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Steps in which the limit between the two verdicts is searched.
STEPS = 400


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without '://'."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        of, _, start = rule.partition("/")
        fits = ((host == of) | host.endswith("." + of)) & path.startswith("/" + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def character_ratios(runs: DataFrame, order: int = ORDER) -> DataFrame:
    """Log-likelihood difference (allowed minus blocked) of the last character of each run, given the rest.

    runs: (run, allowed, blocked), distinct runs of `order` characters with their counts in both kinds of URLs.
    """
    shorter = None
    for n in range(1, order + 1):
        here = runs.groupBy(F.expr(f"right(run, {n})").alias("run")).agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
        if shorter is not None:
            lower = shorter.select(F.col("run").alias("rest"), "p_allowed", "p_blocked")
            here = here.withColumn("rest", F.expr(f"right(run, {n - 1})")).join(lower, "rest").drop("rest")
        context = Window.partitionBy(F.expr(f"left(run, {n - 1})"))
        for kind in ("allowed", "blocked"):
            total, kinds = F.sum(kind).over(context), F.sum((F.col(kind) > 0).cast("int")).over(context)
            back = F.col(f"p_{kind}") if shorter is not None else F.lit(1.0 / ALPHABET)
            seen = (F.greatest(F.col(kind) - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * back) / total
            here = here.withColumn(f"new_{kind}", F.when(total > 0, seen).otherwise(back))
        shorter = here.select("run", "allowed", "blocked", F.col("new_allowed").alias("p_allowed"), F.col("new_blocked").alias("p_blocked"))
    return shorter.select("run", (F.log("p_allowed") - F.log("p_blocked")).alias("ratio"))


def judge_urls(pages: DataFrame, rules=RULES, order: int = ORDER) -> DataFrame:
    """Verdict on every row of pages (`page_id`, `url`; other columns are not read).

    Returns page_id, host, path, rule (null if none fits), verdict (allow or
    block) and score, the mean log-likelihood difference per character.  Null
    URLs and those without '://' have an empty host and path, and as they have
    no characters to judge they are allowed, with score 0.  Without ruled URLs
    of both kinds every score is 0 and the rest is allowed.  Repeated rows each
    get their row.
    """
    host, path = url_parts(F.col("url"))
    parted = pages.select("page_id", host.alias("host"), path.alias("path"))
    parted = parted.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    address = F.concat("host", "path")
    urls = parted.select(address.alias("address"), F.col("found.verdict").alias("ruled")).filter("address != ''").distinct()
    urls = urls.withColumn("held_out", F.pmod(F.xxhash64("address"), F.lit(5)) == 0)
    padded = F.concat(F.lit("\x02" * (order - 1)), F.col("address"), F.lit("\x03"))
    runs = urls.select("*", F.explode(F.transform(F.sequence(F.lit(1), F.length("address") + 1), lambda i: F.substring(padded, i, F.lit(order)))).alias("run"))
    taught = lambda verdict: F.sum(((F.col("ruled") == verdict) & ~F.col("held_out")).cast("int"))
    counts = runs.groupBy("run").agg(F.coalesce(taught("allow"), F.lit(0)).alias("allowed"), F.coalesce(taught("block"), F.lit(0)).alias("blocked"))
    scores = runs.join(character_ratios(counts, order), "run").groupBy("address", "ruled", "held_out").agg(F.avg("ratio").alias("score"))

    limit = scores.filter("held_out and ruled is not null").groupBy(F.round(F.least(F.greatest("score", F.lit(-2.0)), F.lit(2.0)) * (STEPS // 4)).alias("step")).agg(
        F.sum((F.col("ruled") == "allow").cast("int")).alias("allow"), F.sum((F.col("ruled") == "block").cast("int")).alias("block")
    )
    up = Window.orderBy("step")
    wrong = F.sum("allow").over(up) / F.greatest(F.sum("allow").over(Window.partitionBy()), F.lit(1)) - F.sum("block").over(up) / F.greatest(F.sum("block").over(Window.partitionBy()), F.lit(1))
    limit = limit.withColumn("wrong", wrong).agg((F.min_by(F.col("step") + 0.5, F.struct("wrong", F.abs("step"))) / (STEPS // 4)).alias("limit"))

    judged = parted.join(scores.select("address", "score"), F.concat("host", "path") == F.col("address"), "left")
    score = F.coalesce("score", F.lit(0.0))
    blocked = F.col("address").isNotNull() & (score < F.coalesce(limit.scalar(), F.lit(0.0)))
    by_model = F.when(blocked, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_model).alias("verdict"), score.alias("score"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
