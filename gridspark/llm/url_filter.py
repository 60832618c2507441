"""URL filtering by host and path rules, with a learned verdict where no rule fits.

The model is a logistic regression on hashed character n-grams of host and path, trained from
a small table of labelled URLs. Everything runs as DataFrame expressions and Spark ML.

A null URL, or one without ``://``, has an empty host and path and no rule. Without any
labelled URL the verdict is ``allow``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.tables import read

RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))
#: Small labelled table: host names of unwanted and of ordinary sites.
BLOCKED_HOSTS = (
    "casino-bonus.com", "best-casino.net", "online-casino-royal.org", "win-jackpot.com", "poker-win.net",
    "slots-free-spins.com", "bets-today.com", "sports-bets.net", "free-betting.org", "bet-win-cash.com",
    "adult-video.com", "adult-chat.net", "xxx-tube.com", "hot-porn.net", "sex-cams.org", "adult-dating.com",
    "cheap-viagra.com", "pills-online.net", "buy-cheap-pills.com", "discount-pharmacy-pills.org",
    "cheap-meds.net", "diet-pills.com", "spam-mail.net", "link-farm.org", "seo-link-farm.com",
    "spam-links.net", "content-farm.com", "ads-server.com", "track-clicks.net", "ads.banner-track.com",
    "click-tracker.org", "ad-track.net", "popup-ads.com", "free-money-loans.com", "payday-loans-cash.net",
    "free-prizes-win.com", "cheap-replica-watches.com", "crack-keygen-warez.net")
ORDINARY_HOSTS = (
    "city-library.org", "morning-post.com", "gardener.net", "history.university.org",
    "software.org", "weather.com", "the-times.com", "recipes.kitchen.net", "museum.org",
    "hospital.org", "travel-notes.net", "science-weekly.com", "forum.astronomy.org", "shop.books.com",
    "bakery.net", "wiki.languages.org", "school.district.net", "thinking.com", "theatre.org",
    "maps.region.net", "station.com", "research-institute.org", "train-times.net", "music-lessons.com",
    "parliament.org", "archive.letters.net", "another-day.com", "sports-club.org", "the-farmer.net",
    "addresses.com", "tracks-and-trails.org", "betterment.org", "free-software.org", "winter.net",
    "cheaper-by-train.org", "there-and-then.com", "nation.net", "information.org", "others.com",
    "handbook.net", "north-street.com", "heating.org", "interest.net", "restoration.com",
    "essex-heritage.org", "engineering.com", "reading.net", "standards.org", "thanks.net",
    "estate.com", "anderson.net", "entrance.org", "tradition.com", "notation.net")
#: Every labelled host appears with each of these, so that only its name tells the classes apart.
PREFIXES, PATHS = ("", "www.", "blog.", "m."), ("/", "/en/1234", "/fr/567.html", "/de/89/", "/es/2024")

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host (A-Z only) and path of a URL; both empty when it has no ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), CAPITALS, SMALL)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct ``(rule, verdict)`` of the longest rule that fits a host and path, else null.

    A rule fits its host and every subdomain when the path starts with the rule's path.
    """
    fits = [F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(start),
                   F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
            for name, start, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1]))]
    return F.coalesce(*fits)


def grams(text: Column, sizes: Sequence[int] = (3, 4, 5)) -> Column:
    """The character n-grams of a text; texts shorter than ``n`` have none of that size."""
    return F.concat(*(
        F.when(F.length(text) >= n, F.transform(F.sequence(F.lit(1), F.length(text) - (n - 1)),
                                                lambda i, n=n: F.substring(text, i, n)))
        .otherwise(F.array().cast("array<string>")) for n in sizes))


class UrlModel:
    """Chance that a URL should be blocked, learned from ``(host, path, blocked)`` rows.

    All digits count as 0. The feature space is wide, so that n-grams never seen in training
    rarely share a weight with one that was.
    """

    def __init__(self, labelled: DataFrame, features: int = 1 << 19, penalty: float = 0.00002):
        self.hashing = HashingTF(numFeatures=features, binary=True, inputCol="url_grams", outputCol="url_features")
        self.model = None
        if not labelled.isEmpty():
            self.model = LogisticRegression(
                featuresCol="url_features", labelCol="blocked", probabilityCol="url_chance",
                rawPredictionCol="url_margin", predictionCol="url_class", regParam=penalty, maxIter=40,
            ).fit(self._features(labelled).select("url_features", "blocked"))

    def _features(self, urls: DataFrame) -> DataFrame:
        spelled = F.translate(F.concat(F.lit("^"), F.col("host"), F.col("path"), F.lit("$")), "123456789", "0" * 9)
        return self.hashing.transform(urls.withColumn("url_grams", grams(spelled)))

    def score(self, urls: DataFrame) -> DataFrame:
        """``urls`` with ``block_score``, 0 to 1; 0 when nothing was labelled."""
        if self.model is None:
            return urls.withColumn("block_score", F.lit(0.0))
        scored = self.model.transform(self._features(urls))
        chance = vector_to_array("url_chance")
        return scored.select(*urls.columns, F.when(F.size(chance) > 1, F.get(chance, F.lit(1)))
                             .otherwise(0.0).alias("block_score"))


def labelled_hosts(spark: SparkSession) -> DataFrame:
    """The labelled table as ``(url, blocked)``."""
    return spark.createDataFrame(
        [(f"http://{prefix}{host}{path}", float(blocked))
         for blocked, hosts in ((1, BLOCKED_HOSTS), (0, ORDINARY_HOSTS))
         for host in hosts for prefix in PREFIXES for path in PATHS], "url string, blocked double").coalesce(1)


def with_parts(urls: DataFrame) -> DataFrame:
    """``urls`` with the ``host`` and ``path`` of its ``url`` column."""
    host, path = host_and_path(F.col("url"))
    return urls.withColumns({"host": host, "path": path})


def filter_urls(pages: DataFrame, labelled: DataFrame,
                rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_score`` of every page.

    ``labelled`` holds ``(url, blocked)``; it trains the model that decides where no rule fits.
    """
    urls = (with_parts(pages.select("page_id", "url")).drop("url")
            .withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules)))
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return UrlModel(with_parts(labelled)).score(urls).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce(F.col("fit.verdict"), learned).alias("verdict"), "block_score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return filter_urls(read(spark, data_dir, "pages"), labelled_hosts(spark))
