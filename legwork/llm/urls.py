"""Judge URLs by host and path rules, and by character models where no rule fits.

URLs that a rule allows or blocks teach two variable-order Markov models over
characters, one of accepted and one of rejected URLs. A model predicts a character
from up to ORDER - 1 characters before it; the estimate for each length is smoothed
with that for the next shorter one. Only character runs that make up at least one in
MIN_SHARE of the runs of either kind are kept, which bounds the table whatever the
number of URLs and however rare a kind is; a character whose full context was not kept is judged by the longest
one that was. A URL's score is the mean, per character, of how much likelier the model
of accepted URLs finds it. The score at which URLs are accepted is calibrated on one
in five of the ruled URLs, kept out of the models.

Everything is expressed in DataFrame functions.

Defined results: a null URL or one without ``://`` has an empty host and path and fits
no rule; a URL without a rule is allowed if the rules give examples of one kind only or
none, or if it has no characters to score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.llm.storage import stored

ORDER = 5
MIN_SHARE = 20_000
_WEIGHT = 2.0
_HOLD_OUT = 5
#: (verdict, host and path that a URL must fit).
Rule = tuple[str, str]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def best_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (verdict, rule) of the longest rule that fits, or null."""
    chosen = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + start))
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(chosen)
    return chosen


def _characters(urls: DataFrame) -> DataFrame:
    """One row per character: ``run``, the character with up to ORDER - 1 before it."""
    padded = F.concat(F.lit("^"), F.col("body"))
    places = F.sequence(F.lit(2), F.length("body") + 1)
    run = F.transform(places, lambda i: F.substring(padded, F.greatest(F.lit(1), i - ORDER + 1), F.least(i, F.lit(ORDER))))
    return urls.filter(F.length("body") > 0).withColumn("run", F.explode(run))


def character_models(examples: DataFrame) -> DataFrame:
    """(run, ratio): log of how much likelier accepted URLs continue this way than rejected ones.

    ``examples`` has ``body`` and ``good``. A run is kept if it makes up
    one in MIN_SHARE of either kind, so there are at most 2 * ORDER * MIN_SHARE rows.
    """
    longest = _characters(examples).groupBy("run").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    lengths = F.sequence(F.lit(1), F.length("run"))
    runs = (
        stored(longest, "url-runs")
        .withColumn("size", F.explode(lengths))
        .groupBy("size", F.expr("right(run, size)").alias("run"))
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    )
    runs = stored(runs, "url-runs")
    totals = runs.filter("size = 1").agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"), F.count(F.lit(1)).alias("alphabet")).first()
    if not totals.all_good or not totals.all_bad:
        return runs.select("run", F.lit(0.0).alias("ratio")).limit(0)
    kept = runs.filter((F.col("good") * MIN_SHARE >= totals.all_good) | (F.col("bad") * MIN_SHARE >= totals.all_bad))
    start = 1.0 / (totals.alphabet + 1)
    model = None
    for size in range(1, ORDER + 1):
        own = kept.filter(F.col("size") == size)
        if size == 1:
            own = own.withColumn("all_good", F.lit(totals.all_good)).withColumn("all_bad", F.lit(totals.all_bad))
            own = own.withColumn("short_good", F.lit(start)).withColumn("short_bad", F.lit(start))
        else:
            heads = runs.filter(F.col("size") == size).groupBy(F.expr(f"left(run, {size - 1})").alias("head")).agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
            shorter = model.filter(F.length("run") == size - 1).select(F.col("run").alias("tail"), F.col("p_good").alias("short_good"), F.col("p_bad").alias("short_bad"))
            own = own.withColumn("head", F.expr(f"left(run, {size - 1})")).withColumn("tail", F.expr(f"right(run, {size - 1})")).join(heads, "head").join(shorter, "tail")
        p = [((F.col(k) + _WEIGHT * F.col(f"short_{k}")) / (F.col(f"all_{k}") + _WEIGHT)).alias(f"p_{k}") for k in ("good", "bad")]
        own = own.select("run", *p)
        model = stored(own if model is None else model.union(own), "url-model")
    return model.select("run", F.log(F.col("p_good") / F.col("p_bad")).alias("ratio"))


def _scores(urls: DataFrame, model: DataFrame) -> DataFrame:
    """(key, score) of every different ``body``: its mean ratio per character."""
    rows, ratio = _characters(urls), F.lit(None).cast("double")
    for size in range(1, ORDER + 1):
        # Bounded by the share that a kept run must hold.
        own = F.broadcast(model.filter(F.length("run") == size).select(F.col("run").alias(f"run{size}"), F.col("ratio").alias(f"ratio{size}")))
        rows = rows.join(own, F.expr(f"right(run, {size})") == F.col(f"run{size}"), "left")
        ratio = F.coalesce(F.col(f"ratio{size}"), ratio)
    return rows.groupBy("key").agg(F.avg(F.coalesce(ratio, F.lit(0.0))).alias("score"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], page_id: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, score (null where a rule decides)."""
    host, path = url_parts(F.col(url).cast("string"))
    parts = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("found", best_rule(F.col("host"), F.col("path"), rules))
    ruled = stored(ruled.select("page_id", "host", "path", "found.*").withColumn("body", F.concat("host", "path")).withColumn("key", F.xxhash64("page_id", "body")), "ruled-urls")
    examples = ruled.filter("verdict is not null").select("body", "key", (F.col("verdict") == "allow").alias("good"))
    held = F.pmod(F.xxhash64("body"), F.lit(_HOLD_OUT)) == 0
    model = character_models(examples.filter(~held))
    tested = _scores(examples.filter(held), model).join(examples.filter(held).select("key", "good").distinct(), "key")
    by_kind = {r.good: r for r in tested.groupBy("good").agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    limit = 0.0
    if len(by_kind) == 2:
        good, bad = by_kind[True], by_kind[False]
        spread = good.spread + bad.spread
        limit = (good.mean * bad.spread + bad.mean * good.spread) / spread if spread else (good.mean + bad.mean) / 2
    scores = _scores(ruled.filter("verdict is null").select("key", "body").distinct(), model)
    learned = F.when(F.col("score") < limit, "block").otherwise("allow")
    return ruled.join(scores, "key", "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"), "score")
