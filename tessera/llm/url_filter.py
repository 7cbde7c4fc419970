"""Which web addresses to crawl or keep, with DataFrame functions only.

Stated rules decide first. For all other addresses a logistic regression over
hashed character n-grams of host and path tells addresses that look like
spam, advertising or tracking from ordinary ones. It is trained from a small
table of labelled addresses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import table

#: (verdict, host and path): fits the host and its subdomains where the path starts alike.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))

#: Made-up addresses of the kinds to block and to keep.
BLOCKED = """
http://www.casino-royal-win.test/en/12 https://best-casino.test/play/9 http://online-casino-bonus.test/
https://poker-jackpot.test/en/slots.html http://win-big-slots.test/fr/4 https://m.betting-odds.test/en/88
http://cheap-pills-online.test/buy/3 https://pills-pharmacy.test/en/viagra.html http://discount-meds.test/de/7
https://cheap-viagra.test/es/21 http://www.weight-loss-pills.test/en/5 https://cheap-watches.test/replica/2
http://ads-server.test/banner/1 https://ads.clicks.test/en/302 http://track-clicks.test/pixel.gif
https://ad-tracker.test/fr/track/6 http://m.ads-network.test/en/17 https://popup-ads.test/es/9.html
http://free-money-now.test/en/1 https://payday-loans-fast.test/apply http://xxx-cams.test/live/8
https://hot-xxx-videos.test/en/55 http://free-prize-winner.test/claim/2 https://crypto-doubler.test/win/4
http://casino-win-cash.test/de/31 https://www.pills4cheap.test/fr/61 http://tracking-ads.test/en/40
https://adult-videos.test/en/6 http://adult-dating.test/es/77
""".split()
KEPT = """
https://www.library-archive.test/en/12 http://news.city-herald.test/en/2024/9 https://blog.gardening.test/fr/4
http://history-museum.test/de/88.html https://m.recipes-kitchen.test/en/3 http://university.test/physics/7
https://docs.software.test/en/guide.html http://weather.test/es/21 https://www.mathematics.test/en/5
http://hospital.test/patients/2 https://forum.bicycles.test/en/302 http://music-school.test/fr/6
https://travel-notes.test/en/17 http://www.birdwatching.test/es/9.html https://court-records.test/en/1
http://local-council.test/minutes/8 https://poetry.test/de/55 http://open-data.test/en/table/2
https://www.novels.test/fr/61 http://thesis.test/en/40 https://atlas.test/de/31 http://m.theatre.test/en/4000
https://blog.onthe.test/en/7332?page=2 http://interest.test/es/1993#top https://www.thenation.test/fr/1245/
http://stationery.test/en/6288.html https://another.test/de/9537
""".split()


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null or where ``://`` is missing."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def ruled(rules: tuple[tuple[str, str], ...], host: str = "host", path: str = "path") -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does."""
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for said, rule in sorted(rules, key=lambda r: len(r[1])):  # a longer rule replaces what a shorter one said
        domain, slash, start = rule.partition("/")
        fits = ((F.col(host) == domain) | F.endswith(F.col(host), F.lit("." + domain))) \
            & F.startswith(F.col(path), F.lit(slash + start))
        found, verdict = (F.when(fits, F.lit(new)).otherwise(old) for new, old in ((rule, found), (said, verdict)))
    return found, verdict


def n_grams(host: str = "host", path: str = "path", sizes: tuple[int, ...] = (3, 4, 5)) -> Column:
    """Character n-grams of the host, between marks for its ends, and of the path, whose digits count as one."""
    def grams(text: Column, n: int) -> Column:
        last = F.length(text) - n + 1
        return F.when(last > 0, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
                                            lambda i: F.substring(text, i, F.lit(n)))).otherwise(F.array())
    texts = (F.concat(F.lit("^"), host, F.lit("$")), F.concat(F.lit(":"), F.regexp_replace(path, "[0-9]", "0")))
    return reduce(F.concat, [grams(text, n) for text in texts for n in sizes])


def _described(urls: DataFrame) -> DataFrame:
    host, path = host_and_path("url")
    return urls.withColumns({"host": host, "path": path}).withColumn("_grams", n_grams())


def train(labelled: DataFrame, buckets: int = 1 << 14, penalty: float = 0.01) -> PipelineModel:
    """Fit the regression to a small table ``url, label`` (1: block)."""
    return Pipeline(stages=[
        HashingTF(inputCol="_grams", outputCol="_features", numFeatures=buckets, binary=True),
        LogisticRegression(featuresCol="_features", labelCol="label", regParam=penalty, rawPredictionCol="_raw",
                           probabilityCol="_probability", predictionCol="_label"),
    ]).fit(_described(labelled))


def labelled_examples(spark: SparkSession) -> DataFrame:
    rows = [F.struct(F.lit(url).alias("url"), F.lit(label).alias("label"))
            for label, urls in ((1.0, BLOCKED), (0.0, KEPT)) for url in urls]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge(pages: DataFrame, model: PipelineModel, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_probability`` for every row.

    ``verdict`` is the longest fitting rule's; without one it is ``block``
    where the model finds that likelier than not. Null and malformed
    addresses have an empty host and path, which no rule fits.
    """
    rule, verdict = ruled(rules)
    scored = model.transform(_described(pages.select("page_id", "url"))) \
        .withColumn("block_probability", vector_to_array("_probability")[1])
    said = F.when(F.col("block_probability") > 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, said).alias("verdict"),
                         "block_probability")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every stored page."""
    return judge(table(spark, folder, "pages"), train(labelled_examples(spark)))
