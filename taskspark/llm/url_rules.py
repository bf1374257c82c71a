"""Allow and block rules for URLs, by host and beginning of the path.

All keys under which a rule could be listed for a URL (each parent domain with
each listed length of path) are looked up in a blocked Bloom filter: one 64-bit
word for each block, in which a key sets a few bits.  The filter is a table that
keys meet by the number of their block.  Only URLs with a possible hit go on to an
exact hash join, which removes false positives.  Everything runs
as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_RULE = 16
BITS_PER_KEY = 4
BROADCAST_WORDS = 1 << 20  # a filter of up to 16 MB goes to all tasks, a larger one is joined

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Between the first :// and the next of / ? #, A-Z in lower case; empty without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the host's end to the next of ? #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _word(key: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(words)).cast("int")


def _bits(key: Column) -> Column:
    """The bits of a key within its word, taken from a second hash."""
    bits = F.xxhash64(key, F.lit("bits"))
    one = F.lit(1).cast("long")
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        at = F.call_function("shiftrightunsigned", bits, F.lit(6 * i)).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, at))
    return mask


def _filter_words(keys: DataFrame, words: int) -> DataFrame:
    """(word, held): the filter's blocks that have bits."""
    held = keys.select(_word(F.col("key"), words).alias("word"), _bits(F.col("key")).alias("bits"))
    held = held.groupBy("word").agg(F.bit_or("bits").alias("held"))
    return F.broadcast(held) if words <= BROADCAST_WORDS else held


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Columns of ``pages`` (url, ...) with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has host, path (empty for the whole host) and verdict.  A rule
    fits its host and all subdomains if the URL's path starts with the rule's.
    The longest fitting rule wins; of equally long ones that with the longer
    host, then the smaller verdict.  Its name is the host with the path, or with
    a slash if it has none.  URLs that no rule fits get a null rule and the
    ``default`` verdict.

    A null URL and one without :// have empty host and path, which no rule fits.
    Rules without host are ignored.  Columns of the result's names are replaced.
    """
    listed = rules.where("host != ''").select(
        "host", F.coalesce("path", F.lit("")).alias("path"), "verdict").withColumn("key", F.concat_ws("\n", "host", "path"))
    count, lengths = listed.agg(F.count("*"), F.sort_array(F.collect_set(F.length("path")))).first()
    words = max(1, count * BITS_PER_RULE // 64)

    judged = pages.drop("rule", "verdict").withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    labels = F.split("host", "\\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path")),
                         lambda n: F.substring(F.col("path"), F.lit(1), n))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat_ws("\n", d, s))))
    urls = judged.select("host", "path").distinct().select("host", "path", F.explode(keys).alias("key"))
    hits = (urls.withColumns({"word": _word(F.col("key"), words), "bits": _bits(F.col("key"))})
            .join(_filter_words(listed, words), "word").where(F.col("held").bitwiseAND(F.col("bits")) == F.col("bits")))
    name = F.concat("host", F.when(F.col("path") == "", "/").otherwise(F.col("path")))
    exact = listed.select("key", name.alias("rule"), "verdict", F.length("host").alias("host_length"))
    best = (hits.select("host", "path", "key").join(exact, "key").groupBy("host", "path")
            .agg(F.min(F.struct(-F.length("rule"), -F.col("host_length"), "verdict", "rule")).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))
    order = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return judged.join(best, ["host", "path"], "left").select(
        *order, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
