"""URL filter: listed rules first, gradient-boosted trees on lexical features for the rest."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Host up to /, ?, # or the end; then the path up to ? or #.
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = [
    "url_length", "host_length", "path_length", "depth", "host_parts", "hyphens", "digit_ratio", "host_digits",
    "entropy", "parameters", "longest_part", "vowel_ratio", "suffix_rate",
]


def host_of(url: Column) -> Column:
    """The host with A-Z in lower case; empty for a NULL url or one without ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host, then path from the first slash) that fits the host or a parent domain and starts the path."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest), F.lit(rule)).otherwise(fits)
    return fits


def _length(pattern: str, text: Column) -> Column:
    """Characters of a text that match a class."""
    return F.length(F.regexp_replace(text, f"[^{pattern}]", "")).cast("double")


def lexical(urls: DataFrame) -> DataFrame:
    """Adds the lexical features, all but the suffix's, and the suffix: the last two parts of the host."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    letters = F.split(host, "")
    share = F.transform(F.array_distinct(letters), lambda c: F.size(F.filter(letters, lambda x: x == c)) / F.size(letters))
    parts = F.split(host, r"[.-]")
    return urls.withColumns({
        "url_length": F.length(url).cast("double"),
        "host_length": F.length(host).cast("double"),
        "path_length": F.length(path).cast("double"),
        "depth": _length("/", path),
        "host_parts": _length(".", host),
        "hyphens": _length(r"\-", host),
        "digit_ratio": _length("0-9", url) / F.greatest(F.length(url), F.lit(1)),
        "host_digits": _length("0-9", host),
        "entropy": F.aggregate(share, F.lit(0.0), lambda s, p: s - p * F.log2(p)),
        "parameters": _length("=", url),
        "longest_part": F.array_max(F.transform(parts, F.length)).cast("double"),
        "vowel_ratio": _length("aeiou", host) / F.greatest(F.length(host), F.lit(1)),
        "suffix": F.substring_index(host, ".", -2),
    })


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str], sample: int = 20_000, trees: int = 10, depth: int = 4) -> DataFrame:
    """(page_id, host, path, rule, score, verdict) for each row of pages(page_id, url).

    rules maps a rule such as `example.com/de/` to allow or block; the longest
    that fits decides. Other urls are blocked if the trees' score, learnt from
    labelled(url, label) with label 1 for unwanted ones, reaches 0.5. At most
    `sample` distinct labelled urls are used, chosen by a hash of the url; the
    rarer label weighs more, so that both count the same. A NULL url has an
    empty host and path and is scored as an empty text. If the labels hold one
    class only, every score is that class.
    """
    chosen = labelled.where(F.col("label").isin(0, 1) & F.col("url").isNotNull()).groupBy("url").agg(F.max("label").cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("url"), "url").limit(sample).withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    known = lexical(chosen).checkpoint()
    classes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    rated = lexical(pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")))
    if len(classes) == 2:
        share = classes[1.0] / sum(classes.values())
        # At most `sample` suffixes, so the table may go to every task. Twenty pseudo-counts keep rare suffixes near the mean.
        rates = known.groupBy(F.col("suffix").alias("of")).agg(((F.sum("label") + 20 * share) / (F.count("*") + 20)).alias("suffix_rate"))

        def vectors(rows: DataFrame) -> DataFrame:
            joined = rows.join(F.broadcast(rates), F.col("suffix") == F.col("of"), "left").fillna(share, ["suffix_rate"])
            return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(joined)

        weight = F.when(F.col("label") == 1, 0.5 / share).otherwise(0.5 / (1 - share))
        trainer = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7, weightCol="weight", minInstancesPerNode=2)
        model = trainer.fit(vectors(known).withColumn("weight", weight).select("features", "label", "weight"))
        rated = model.transform(vectors(rated)).withColumn("score", vector_to_array("probability")[1])
    else:
        rated = rated.withColumn("score", F.lit(max(classes, default=0.0)))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.lit(None)
    learnt = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    verdict = F.coalesce(F.element_at(verdicts, F.col("rule")), learnt) if rules else learnt
    return rated.withColumn("rule", rule).select("page_id", "host", "path", "rule", "score", verdict.alias("verdict"))
