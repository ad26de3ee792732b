"""URL filter: rules for hosts and paths, and a linear model on character n-grams for the rest.

Everything here is DataFrame functions and MLlib, without Python on the
executors. The model is a logistic regression on hashed n-grams of host and
path, fitted on a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK, ALLOW = "block", "allow"

#: Host and path beginnings with their verdicts.
RULES = (("net/", BLOCK), ("example.net/en/", ALLOW), ("example.com/de/", BLOCK), ("org/fr/", ALLOW))

#: Invented URLs of pages that corpora leave out, and of pages that they keep.
BLOCKED_URLS = (
    "cheap-pills.example.com/en/450", "www.cheap-pills.example.com/fr/176/", "pills-online.example.com/order", "cheap-meds.example.org/buy-now", "discount-viagra.example.com/en/12",
    "spam-farm.example.org/en/728", "www.spam-farm.example.com/de/91", "link-farm.example.com/page/8", "seo-links.example.org/backlinks", "free-backlinks.example.com/en/3",
    "casino-bonus.example.com/en/777", "online-casino.example.org/spin", "best-poker.example.com/free-chips", "slots-win.example.com/jackpot", "bet-now.example.org/odds",
    "free-porn.example.com/videos", "xxx-videos.example.org/en/5", "adult-cams.example.com/live", "hot-singles.example.org/chat", "sexy-dates.example.com/en/9",
    "payday-loans.example.com/apply", "fast-cash.example.org/en/44", "get-rich-quick.example.com/course", "crypto-doubler.example.com/send", "replica-watches.example.org/rolex",
    "warez-download.example.com/crack", "free-keygen.example.org/serial", "torrent-movies.example.com/hd", "click-ads.example.com/win-prize", "free-iphone.example.org/claim",
)
KEPT_URLS = (
    "www.example.com/en/148.html", "blog.example.com/en/853/", "m.example.org/en/25", "news.example.org/world/2024", "library.example.org/books/12",
    "www.gardening.example.com/en/474.html", "docs.example.org/manual/start", "history.example.com/fr/825", "blog.walking.example.org/es/978", "forum.example.com/thread/40",
    "www.school.example.org/de/252", "recipes.example.com/bread", "weather.example.org/en/519", "science.example.com/articles/7", "museum.example.org/fr/414",
    "m.theatre.example.com/en/676", "music.example.org/en/685", "blog.travel.example.com/es/575", "www.city.example.org/en/471", "maps.example.com/en/618/",
    "research.example.org/papers/3", "www.farming.example.com/de/925", "health.example.org/en/762", "wiki.example.com/page", "blog.letters.example.org/en/777",
    "therin.example.com/en/770", "www.anders.example.org/en/334/", "blog.thering.example.com/en/328", "stone.example.com/en/960", "m.harbour.example.com/en/88",
)

#: Lengths of the n-grams and number of hashed features.
GRAMS, FEATURES = (3, 4), 1 << 14


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled table that the filter learns from by default: ``url``, ``label`` (1 is blocked)."""
    rows = [(f"http://{u}", 1.0) for u in BLOCKED_URLS] + [(f"http://{u}", 0.0) for u in KEPT_URLS]
    values = ", ".join(f"('{url}', {label}D)" for url, label in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS t(url, label)")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule whose host is ``host`` or a parent of it and whose path begins ``path``; null for none."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        own, slash, start = rule.partition("/")
        fits = ((host == own) | F.endswith(host, F.lit(f".{own}"))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _gram(text: Column, size: int):
    return lambda i: F.substring(text, i, F.lit(size))


def _with_grams(urls: DataFrame) -> DataFrame:
    plain = F.regexp_replace(F.concat("host", "path"), "[0-9]+", "0")  # which number a page has tells nothing
    text = F.concat(F.lit("^"), plain, F.lit("$$$"))
    grams = [F.transform(F.sequence(F.lit(1), F.length(text) - n + 1), _gram(text, n)) for n in GRAMS]
    return urls.withColumn("grams", F.concat(*grams))


def learn(labelled: DataFrame) -> PipelineModel:
    """The n-gram model from ``url`` and ``label`` (1 is blocked, 0 is kept)."""
    rows = _with_grams(labelled.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "label")).coalesce(1)
    stages = [HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True), LogisticRegression(regParam=0.05, maxIter=50)]
    return Pipeline(stages=stages).fit(rows)


def filter_urls(pages: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str]] = RULES, *, key: str = "page_id", url: str = "url") -> DataFrame:
    """Host, path, matching rule, verdict and the model's score for every page.

    The verdict is the rule's, or ``block`` where no rule fits and the score
    is over one half. A null URL and one without ``://`` have an empty host
    and path, which the model judges as any other. Repeated pages stay.
    """
    parts = pages.select(F.col(key).alias("page"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    scored = model.transform(_with_grams(parts)).withColumn("score", vector_to_array("probability")[1])
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.when(F.col("score") > 0.5, BLOCK).otherwise(ALLOW)
    for text, own in rules:
        verdict = F.when(F.col("rule") == text, own).otherwise(verdict)
    return scored.withColumn("rule", rule).select(F.col("page").alias(key), "host", "path", "rule", verdict.alias("verdict"), "score")
