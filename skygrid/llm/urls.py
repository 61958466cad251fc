"""URL filter: host and path rules first, then a character language model.

DataFrame expressions only.  URLs that a rule allows or blocks train two
variable-order Markov models over the characters of host and path.  A URL that
no rule fits is judged by the difference of its log-likelihoods under the two,
per character, against a threshold set on rule-judged URLs kept out of training.

Each model is an array of counts with a fixed number of slots; runs of one to
``order`` characters are hashed to a slot, so the models have the same size
whatever the number of URLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.llm.storage import read_table, stored

#: Host and path prefix with the verdict for URLs below them; the longest wins.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Characters that stand before and after every URL in the models.
BEFORE, AFTER = "\x02", "\x03"
SLOTS = 1 << 16
#: Weight of the shorter context's estimate, in counts.
SMOOTHING = 2.0
#: Width of the score steps among which the threshold is chosen.
STEP = 0.01


def _rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


def _runs(text: Column, at: Column, order: int) -> list[Column]:
    """Runs of 1 to ``order`` characters that end at a position."""
    return [F.substring(text, at - F.lit(n - 1), F.lit(n)) for n in range(1, order + 1)]


def _slot(run: Column) -> Column:
    return F.pmod(F.xxhash64(run), F.lit(SLOTS)).cast("int")


def _counts(training: DataFrame, order: int) -> dict[str, Column]:
    """Slot counts of allowed (``good``) and blocked (``bad``) URLs as constant arrays.

    At most ``SLOTS`` rows reach the driver.
    """
    at = F.explode(F.sequence(F.lit(order), F.length("padded")))
    characters = training.select("padded", "good", at.alias("at"))
    runs = characters.select("good", F.explode(F.array(*_runs(F.col("padded"), F.col("at"), order))).alias("run"))
    good = F.col("good").cast("long")
    counts = runs.groupBy(_slot(F.col("run")).alias("slot")).agg(F.sum(good).alias("good"), F.sum(1 - good).alias("bad"))
    arrays = {"good": ["0"] * SLOTS, "bad": ["0"] * SLOTS}
    for row in counts.collect():
        for side, array in arrays.items():
            array[row["slot"]] = str(row[side])
    return {side: F.split(F.lit(",".join(array)), ",").cast("array<double>") for side, array in arrays.items()}


def _probability(seen: str, total: float, order: int) -> Column:
    """Smoothed probability of a character after the characters before it.

    ``seen`` holds the counts of the runs of 1 to ``order`` characters ending
    there, then those of the runs before it that they continue.
    """
    chance = F.lit(1 / 256)
    for n in range(order):
        count = F.get(seen, F.lit(n))
        context = F.get(seen, F.lit(order + n - 1)) if n else F.lit(total)
        chance = (count + SMOOTHING * chance) / (F.greatest(context, count) + SMOOTHING)
    return chance


def _scores(urls: DataFrame, counts: dict[str, Column], totals: dict[str, float], order: int) -> DataFrame:
    """Difference of the log-likelihoods of each distinct URL per character,
    above 0 if the URL is more like allowed ones: ``padded`` and ``score``."""
    at = F.explode(F.sequence(F.lit(order), F.length("padded"))).alias("at")
    places = urls.select("padded").distinct().select("padded", at)
    runs = _runs(F.col("padded"), F.col("at"), order) + _runs(F.col("padded"), F.col("at") - 1, order - 1)
    places = places.select("padded", F.array(*map(_slot, runs)).alias("slots"))
    seen = [F.transform("slots", lambda slot: F.get(array, slot)).alias(side) for side, array in counts.items()]
    places = places.select("padded", *seen)
    good, bad = (_probability(side, totals[side], order) for side in ("good", "bad"))
    return places.groupBy("padded").agg(F.avg(F.log(good / bad)).alias("score"))


def _threshold(judged: DataFrame) -> float:
    """The score that best parts allowed from blocked URLs, both weighing the same."""
    step = F.floor(F.col("score") / STEP).cast("long")
    good = F.col("good").cast("long")
    steps = judged.groupBy(step.alias("step")).agg(F.sum(good).alias("good"), F.sum(1 - good).alias("bad")).collect()
    all_good, all_bad = sum(r["good"] for r in steps), sum(r["bad"] for r in steps)
    if not all_good or not all_bad:
        return 0.0
    steps = sorted(steps, key=lambda r: r["step"])
    best, chosen, below_good, below_bad = 0.0, float("-inf"), 0, 0
    for r, after in zip(steps, steps[1:]):
        below_good, below_bad = below_good + r["good"], below_bad + r["bad"]
        gain = below_bad / all_bad - below_good / all_good
        if gain > best:
            best, chosen = gain, (r["step"] + 1 + after["step"]) / 2 * STEP
    return chosen


def filter_urls(spark: SparkSession, pages: DataFrame, rules: dict[str, str] = RULES, order: int = 4) -> DataFrame:
    """Judges the URL of every page.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored.  Returns
    ``page_id``, ``host`` (after the first ``://``, lower-cased in A-Z),
    ``path``, ``rule`` (the longest rule that fits, else null), ``verdict``
    (``allow`` or ``block``) and ``score`` (null where a rule decides).

    A rule is a domain and the start of a path.  It fits the domain and all of
    its subdomains.  A null URL or one without ``://`` has empty host and path.
    When the rules allow no URL or block none, there is nothing to compare
    with, and all that no rule fits are allowed.
    """
    url = F.coalesce("url", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER).alias("host"),
        F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1).alias("path"),
    )
    rows = rows.withColumn("rule", _rule(F.col("host"), F.col("path"), rules))
    text = F.concat(F.lit(BEFORE * (order - 1)), "host", "path", F.lit(AFTER))
    rows = rows.withColumn("padded", text)
    allowed = [r for r, verdict in rules.items() if verdict == "allow"]
    good = F.col("rule").isin(allowed)
    judged = rows.where("rule is not null").select("padded", good.alias("good"))
    kept_out = F.pmod(F.xxhash64("padded"), F.lit(5)) == 0

    sizes = judged.where(~kept_out).groupBy("good").agg(F.sum(F.length("padded") - (order - 1)).alias("n")).collect()
    totals = {"good": 0.0, "bad": 0.0} | {"good" if r["good"] else "bad": float(r["n"]) for r in sizes}
    if all(totals.values()):
        unknown = rows.where("rule is null").select("padded").unionAll(judged.where(kept_out).select("padded"))
        scores = stored(spark, _scores(unknown, _counts(judged.where(~kept_out), order), totals, order), "url-scores")
        threshold = _threshold(judged.where(kept_out).join(scores, "padded"))
        rows = rows.join(scores, "padded", "left").withColumn("score", F.when(F.col("rule").isNull(), F.col("score")))
        guess = F.when(F.col("score") < threshold, "block").otherwise("allow")
    else:
        rows = rows.withColumn("score", F.lit(None).cast("double"))
        guess = F.lit("allow")
    verdict = F.when(F.col("rule").isNull(), guess).when(good, "allow").otherwise("block")
    return rows.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judges the URLs of the whole ``pages`` table."""
    return filter_urls(spark, read_table(spark, folder, "pages"))
