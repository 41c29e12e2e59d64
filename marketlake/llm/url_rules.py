"""Allowing and blocking URLs: explicit rules first, then association rules mined from what those decide.

A URL is a set of tokens: the labels of its host, the parts of its path, and the names in its query.
FP-growth finds token combinations that are frequent among the URLs that explicit rules
judge; those that nearly always go with one verdict become rules for all others. Each mined rule is
indexed by its rarest token only, so a URL is compared with few of them.

The combinations of a long URL's tokens double with each token, so two kinds of token are
settled beforehand, without changing a verdict. Tokens that occur in exactly the same URLs
count as one item. An item that occurs with one verdict only is a rule by itself, and no
combination with it can be surer.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.session import stored

# Explicit rules: (host and path prefix, verdict).
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))
MIN_SUPPORT = 0.001
# URLs that a rule must rest on, however small the table.
MIN_URLS = 10
MIN_CONFIDENCE = 0.9
MAX_TOKENS = 3
DEFAULT = "allow"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of a URL; both empty for a null or a text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def explicit_rule(rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits ``host`` (or a domain above it) and ``path``, else null."""
    fits = []
    for rule, _ in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        domain, slash, prefix = rule.partition("/")
        fits.append(F.when(((F.col("host") == domain) | F.endswith("host", F.lit("." + domain))) & F.startswith("path", F.lit(slash + prefix)), F.lit(rule)))
    return F.coalesce(*fits)


def tokens() -> Column:
    """The different tokens of a URL with ``host``, ``path`` and ``query``; numbers count as one token."""
    def named(kind: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(kind), F.regexp_replace(F.lower(x), r"\d+", "0")))
    query = F.transform(F.split("query", "&"), lambda x: F.substring_index(x, "=", 1))
    return F.array_distinct(F.concat(named("host:", F.split("host", r"\.")), named("path:", F.split("path", "/")), named("query:", query)))


def frequent_items(judged: DataFrame, min_urls: float) -> DataFrame:
    """The tokens in at least ``min_urls`` URLs of ``judged`` (key, tokens, verdict): token, ``item``, freq and ``only``.

    Tokens of exactly the same URLs share an item, named by the first of them; ``only`` is
    the one verdict that they occur with, or null.
    """
    sets = judged.groupBy("key", "verdict").agg(F.first("tokens").alias("tokens"), F.count("*").alias("n"))
    counted = (sets.select("key", "verdict", "n", F.explode("tokens").alias("token")).groupBy("token")
               .agg(F.sum("n").alias("freq"), F.min("verdict").alias("least"), F.max("verdict").alias("most"),
                    F.bit_xor(F.xxhash64("key", "verdict")).alias("a"), F.bit_xor(F.xxhash64("verdict", "key")).alias("b"))
               .filter(F.col("freq") >= min_urls))
    groups = counted.groupBy("freq", "least", "most", "a", "b").agg(F.min("token").alias("item"), F.collect_list("token").alias("members"))
    return stored(groups.select(F.explode("members").alias("token"), "item", "freq", F.when(F.col("least") == F.col("most"), F.col("least")).alias("only")), "url_items")


def item_sets(urls: DataFrame, items: DataFrame) -> DataFrame:
    """The items of each different token set of ``urls`` (key, tokens): key and ``items``; sets without any are left out."""
    sets = urls.groupBy("key").agg(F.first("tokens").alias("tokens"))
    return sets.select("key", F.explode("tokens").alias("token")).join(items, "token").groupBy("key").agg(F.collect_set("item").alias("items"))


def mined_rules(judged: DataFrame, items: DataFrame, urls: int, min_support: float, min_confidence: float) -> DataFrame:
    """Rules from the ``urls`` rows of ``judged`` (key, tokens, verdict): ``needs`` (items), verdict, confidence, support and ``rarest``, the item to index by.

    A rule has at most MAX_TOKENS items and is left out if one with fewer of them
    is as sure of the same verdict.
    """
    named = items.select("item", "freq", "only").distinct()
    alone = named.filter("only IS NOT NULL").select(F.array("item").alias("needs"), F.col("only").alias("verdict"), F.lit(1.0).alias("confidence"),
                                                    (F.col("freq") / urls).alias("support"), F.col("item").alias("rarest"))
    mixed = item_sets(judged, items.filter("only IS NULL"))
    verdict = F.array(F.concat(F.lit("="), "verdict"))
    baskets = judged.select("key", "verdict").join(mixed, "key", "left").select(F.concat(F.coalesce("items", F.array().cast("array<string>")), verdict).alias("items"))
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = stored(model.associationRules.filter(F.startswith(F.element_at("consequent", 1), F.lit("=")) & (F.size("antecedent") <= MAX_TOKENS))
                   .select(F.array_sort("antecedent").alias("needs"), F.substring(F.element_at("consequent", 1), 2, 100).alias("verdict"), "confidence", "support"), "url_rules")
    rarest = (rules.select("needs", "verdict", F.explode("needs").alias("item")).join(named, "item")
              .groupBy("needs", "verdict").agg(F.min_by("item", F.struct("freq", "item")).alias("rarest")))
    rules = rules.join(rarest, ["needs", "verdict"])
    wider = rules.select(F.explode("needs").alias("rarest"), F.col("needs").alias("all"), "verdict", F.col("confidence").alias("sure"))
    narrower = rules.select("rarest", "needs", "verdict", "confidence")
    needless = (wider.join(narrower, ["rarest", "verdict"])
                .filter((F.size("needs") < F.size("all")) & (F.size(F.array_except("needs", "all")) == 0) & (F.col("confidence") >= F.col("sure")))
                .select(F.col("all").alias("needs"), "verdict").distinct())
    return stored(rules.join(needless, ["needs", "verdict"], "left_anti").select(*alone.columns).union(alone), "url_rules")


def judge(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """One row per page: page_id, host, path, ``rule`` (the explicit rule that decides, else null), ``verdict`` and ``confidence``.

    Takes page_id and url; other columns are ignored. ``confidence`` is that of the mined
    rule that decides, the surest that fits; of equally sure ones that with more support.
    Where none fits, as for an empty URL, the verdict is ``allow``. Repeated rows are judged alike.
    """
    host, path = host_and_path(F.col("url"))
    query = F.coalesce(F.regexp_extract("url", r"^[^?#]*\?([^#]*)", 1), F.lit(""))
    verdicts = F.create_map(*[F.lit(x) for rule in rules for x in rule])
    held = stored(pages.select("page_id", host.alias("host"), path.alias("path"), query.alias("query"))
                  .select("page_id", "host", "path", explicit_rule(rules).alias("rule"), F.array_sort(tokens()).alias("tokens"))
                  .withColumn("key", F.sha2(F.to_json("tokens"), 256)).withColumn("explicit", F.element_at(verdicts, F.col("rule"))), "judged_urls")
    judged = held.filter("rule IS NOT NULL").select("key", "tokens", F.col("explicit").alias("verdict"))
    known = held.select("page_id", "host", "path", "rule", F.col("explicit").alias("verdict"), F.lit(None).cast("double").alias("confidence"))
    urls = judged.count()
    if not urls:
        return known.withColumn("verdict", F.lit(DEFAULT))
    min_support = max(min_support, min(1.0, MIN_URLS / urls))
    items = frequent_items(judged, min_support * urls)
    mined = mined_rules(judged, items, urls, min_support, min_confidence)
    # Equal token sets are judged once.
    fitting = (item_sets(held.filter("rule IS NULL"), items).select("key", "items", F.explode("items").alias("rarest")).join(mined, "rarest")
               .filter(F.size(F.array_except("needs", "items")) == 0)
               .groupBy("key").agg(F.max(F.struct("confidence", "support", "verdict")).alias("best")))
    rest = (held.filter("rule IS NULL").join(fitting, "key", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("best.verdict", F.lit(DEFAULT)).alias("verdict"), F.col("best.confidence").alias("confidence")))
    return known.filter("rule IS NOT NULL").union(rest)
