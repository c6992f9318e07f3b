"""Judge URLs by pattern rules.

Rules are indexed by the rarest of their literal tokens, as counted over the
URLs themselves.  A URL's tokens fetch the few rules that can fit it, and only
those run their regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm.arrow_batches import read_table

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Rules up to this many are broadcast, about 20 MB; more are shuffled with the URLs' tokens.
BROADCAST_RULES = 100_000

SITES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Words in host names that mark sites unfit for a training corpus.
HOST_WORDS = ("adult", "casino", "escort", "malware", "pharma", "phishing", "pills", "porn", "sex", "spam", "torrent",
              "viagra", "warez", "xxx")


def _literal(text: Column) -> Column:
    """A pattern that fits just this text."""
    return F.concat(F.lit(r"\Q"), F.replace(text, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("([A-Za-z0-9]+)"))


def site_rules(sites: DataFrame) -> DataFrame:
    """Rules from a table of ``site`` (``host/path``, or a host alone) and ``verdict``.

    A rule fits the host, all its subdomains, and paths that begin with its path.
    """
    host, at = F.substring_index("site", "/", 1), F.instr("site", "/")
    path = F.when(at > 0, _literal(F.expr("substring(site, instr(site, '/'))"))).otherwise("(?:/|$)")
    # A path may end within a word of the URL's, so its last word is no token.
    whole = F.when(at > 0, F.regexp_replace("site", "[A-Za-z0-9]+$", "")).otherwise(F.col("site"))
    return sites.select(F.lit(True).alias("of_site"), F.col("site").alias("name"), "verdict",
                        F.concat(F.lit(r"^(?:[^/]*\.)?"), _literal(host), path).alias("pattern"), _tokens(whole).alias("tokens"))


def host_word_rules(words: DataFrame) -> DataFrame:
    """Rules that block hosts with ``word`` between dots, hyphens or other marks."""
    pattern = F.concat(F.lit("^(?:[^/]*[^a-z0-9/])?"), _literal(F.col("word")), F.lit("(?:[^a-z0-9]|$)"))
    return words.select(F.lit(False).alias("of_site"), F.col("word").alias("name"), F.lit("block").alias("verdict"), pattern.alias("pattern"),
                        _tokens(F.col("word")).alias("tokens"))


def default_rules(spark: SparkSession) -> DataFrame:
    one = spark.range(1)
    sites = one.select(F.explode(F.create_map(*[F.lit(part) for pair in SITES.items() for part in pair])).alias("site", "verdict"))
    return site_rules(sites).union(host_word_rules(one.select(F.explode(F.array(*map(F.lit, HOST_WORDS))).alias("word"))))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    return F.translate(part(1), CAPITALS, SMALL), part(2)


def judge_urls(urls: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """One row per input row: key, host, path, ``rule``, ``verdict`` and ``pattern_rule``.

    ``rules`` come from ``site_rules`` and ``host_word_rules``, any number of
    them.  Of the site rules that fit, the longest decides (of equals, the first
    in the alphabet) and is named in ``rule``.  Else the verdict is that of the
    first other rule that fits, named in ``pattern_rule``, and ``allow`` if none
    does.  Null URLs have an empty host and path, which no rule fits; neither do
    rules without a letter or digit fit anything.  Repeated rows stay; other
    columns are ignored.
    """
    small = F.broadcast if rules.count() <= BROADCAST_RULES else (lambda table: table)
    host, path = host_and_path(F.col(url))
    parsed = urls.select(F.col(key).alias("key"), F.col(url).alias("url")).select("key", "url", host.alias("host"), path.alias("path"))
    words = parsed.select("key", "url", "host", "path", F.posexplode(
        F.array_distinct(F.split(F.concat("host", "path"), "[^A-Za-z0-9]+"))).alias("position", "token"))

    # The index: of each rule's tokens, the one that the fewest URLs hold. A token that none holds leaves the rule out.
    rule_words = rules.select("of_site", "name", "verdict", "pattern", F.size(F.array_distinct("tokens")).alias("needed"),
                              F.explode(F.array_distinct("tokens")).alias("token"))
    counts = words.select("token").join(small(rule_words.select("token").distinct()), "token").groupBy("token").count()
    index = (rule_words.join(counts, "token").groupBy("of_site", "name", "verdict", "pattern", "needed")
             .agg(F.min(F.struct("count", "token")).alias("rarest"), F.count("*").alias("held")).where("held = needed")
             .select("of_site", "name", "verdict", "pattern", F.col("rarest.token").alias("token")))

    fits = F.regexp_like(F.concat("host", "path"), F.col("pattern"))
    order = F.struct(~F.col("of_site"), F.when(F.col("of_site"), -F.length("name")), "name", "verdict", "of_site")
    best = words.join(small(index), "token", "left").groupBy("key", "url", "host", "path").agg(
        F.min(F.when(fits, order)).alias("best"), F.sum((F.col("position") == 0).cast("int")).alias("copies"))
    return best.select(
        F.col("key").alias(key), "host", "path", F.when(F.col("best.of_site"), F.col("best.name")).alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"), F.when(~F.col("best.of_site"), F.col("best.name")).alias("pattern_rule"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy")).drop("copy")


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return judge_urls(read_table(spark, tables_dir, "pages", "page_id", "url"), default_rules(spark))
