"""Allow and block rules for page addresses, looked up through a blocked Bloom filter.

Every rule is a canonical address: a host, which also stands for its subdomains, and the start of a
path.  A page's address has one candidate for each shape of rule (number of host labels, length of
path).  A blocked Bloom filter of the listed addresses, one 64-bit block for each, lets through only
candidates that may be listed; an exact hash join with the list removes the false ones, and the
longest rule left decides.  Lists of blocked sites are fallback rules: they decide where no other fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covary.llm import bloom

#: Allowed and blocked sites of the page crawl.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Well-known sites for adults, of betting and of advert delivery, which hold no text to learn from.
BLOCKED_SITES = (
    "bongacams.com chaturbate.com livejasmin.com onlyfans.com pornhub.com redtube.com spankbang.com stripchat.com xhamster.com xnxx.com xvideos.com "
    "youporn.com "
    "1xbet.com 888casino.com bet365.com betfair.com betway.com bwin.com draftkings.com fanduel.com pokerstars.com stake.com unibet.com williamhill.com "
    "adnxs.com criteo.com doubleclick.net exoclick.com googleadservices.com googlesyndication.com openx.net outbrain.com popads.net propellerads.com "
    "pubmatic.com quantserve.com rubiconproject.com scorecardresearch.com taboola.com"
).split()
#: Verdict for an address that no rule fits.
UNLISTED = "allow"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = UNLISTED) -> DataFrame:
    """One row per row of ``pages`` (page_id, url): page_id, host, path, rule, verdict, listed.

    ``rules`` has host, path and verdict, and may have ``fallback``: such rules count only where no other fits, and stand in
    ``listed`` instead of ``rule``.
    The longest rule that fits wins; of equally long ones that with the longer host, then one that allows.  A null address or one without ``://`` has an empty
    host and path and fits no rule.  Repeated pages give repeated rows; an empty list leaves every
    page ``unlisted``, and without pages there are no rows.
    """
    fallback = F.coalesce("fallback", F.lit(False)) if "fallback" in rules.columns else F.lit(False)
    listed = rules.where("host is not null and path is not null").select(
        F.concat("host", "path").alias("key"), F.length("host").alias("host_length"), "host", "path",
        F.col("verdict").alias("rule_verdict"), fallback.alias("fallback"),
    )
    words = bloom.build(listed.select(F.xxhash64("key")).distinct())
    shapes = listed.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct().collect()
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    coded = F.split(F.lit(",".join(str(s.labels << 32 | s.length) for s in shapes)), ",").cast("array<long>")  # one literal, too

    def candidate(shape: Column) -> Column:
        labels, length = F.shiftright(shape, 32).cast("int"), shape.bitwiseAND(0xFFFFFFFF).cast("int")
        host = F.call_function("substring_index", F.col("host"), F.lit("."), -labels)
        fits = (F.length("path") >= length) & (F.col("host") != "")
        return F.when(fits, F.struct(host.alias("host"), F.substring(F.col("path"), F.lit(1), length).alias("path")))

    full = F.split(F.lit(",".join(map(str, words))), ",").cast("array<long>")  # folded to one literal when planned

    def may_be_listed(address: Column) -> Column:
        key_hash = F.xxhash64(F.concat(address["host"], address["path"]))
        bits = bloom.bits_of(key_hash)
        return address.isNotNull() & (F.get(full, bloom.block_of(key_hash, len(words))).bitwiseAND(bits) == bits)

    possible = F.filter(F.array_distinct(F.transform(coded, candidate)), may_be_listed)
    if shapes:
        hits = (
            judged.select("host", "path", F.explode(possible).alias("c")).distinct()
            .select(F.col("host").alias("of_host"), F.col("path").alias("of_path"), "c.host", "c.path")
            .join(listed, ["host", "path"])
        )
    else:
        hits = listed.select(F.col("host").alias("of_host"), F.col("path").alias("of_path"), "*").limit(0)
    order = F.struct(~F.col("fallback"), F.length("key"), "host_length", F.when(F.col("rule_verdict") == "allow", 1).otherwise(0))
    best = hits.groupBy("of_host", "of_path").agg(
        F.max_by(F.struct("key", "rule_verdict", "fallback"), order).alias("best")
    )
    return judged.join(best, (F.col("host") == F.col("of_host")) & (F.col("path") == F.col("of_path")), "left").select(
        "page_id", "host", "path", F.when(~F.col("best.fallback"), F.col("best.key")).alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(unlisted)).alias("verdict"), F.when(F.col("best.fallback"), F.col("best.key")).alias("listed"),
    )


def site_rules(spark: SparkSession) -> DataFrame:
    """``SITE_RULES``, and ``BLOCKED_SITES`` as fallback."""
    rows = [(*rule, False) for rule in SITE_RULES] + [(host, "", "block", True) for host in BLOCKED_SITES]
    return spark.createDataFrame(rows, "host string, path string, verdict string, fallback boolean")


def run_judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the site rules and the blocked sites on every address of the ``pages`` table."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), site_rules(spark))
