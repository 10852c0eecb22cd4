"""Allow and block rules for web addresses, found through their rarest word.

A rule names a host and the beginning of a path, such as ``example.org`` and ``/news/``; ``*`` in the path stands for
anything.  It fits its host and all subdomains.  Lists of such rules are long, so no address is tried against all of them:

1. Every rule is filed under one literal word that any fitting address must hold whole: the one
   that the fewest of the given addresses hold.
2. The words of an address fetch the rules filed under them.
3. Only those run their regular expression; of the rules that fit, the longest decides.

Everything is DataFrame work.  The rules' size is known from their written table, so Spark sends a short list to all
tasks and joins a long one by word, splitting frequent words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.session import stage

WORD_CHAR = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = f"{WORD_CHAR}+"
# A word of a rule that no fitting address can continue on either side.
WHOLE_WORD = rf"(?<!\*|{WORD_CHAR}){WORD}(?!\*|{WORD_CHAR})"
ANY = ""  # files the rules without such a word; every address fetches them


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _quoted(text: Column) -> Column:
    """``text`` as a literal part of a regular expression."""
    return F.concat(F.lit(r"\Q"), F.replace(text, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def compile_rules(rules: DataFrame) -> DataFrame:
    """(place, pattern, words) of each different rule; of two rules that fit, the greater ``place`` decides.

    Longer rules come later, then those that block, then the greater text.
    """
    host, path = lower_ascii(F.coalesce("host", F.lit(""))), F.coalesce("path", F.lit(""))
    written = rules.filter("verdict is not null").select(host.alias("host"), path.alias("path"), "verdict").distinct()
    rule = F.concat("host", "path")
    any_host = F.when(F.col("host") == "", "[^/]*").otherwise(F.concat(F.lit(r"(?:[^/]*\.)?"), _quoted(F.col("host"))))
    loose_path = F.array_join(F.transform(F.split("path", r"\*"), _quoted), ".*")
    # The host's last word ends with it; the path's last word may go on in the address.
    bounded = F.when(F.col("path") == "", F.col("host")).otherwise(F.regexp_replace(rule, rf"{WORD}\z", "*"))
    return written.select(
        F.struct(F.length(rule).alias("length"), (F.col("verdict") == "block").alias("blocks"), rule.alias("rule"),
                 "verdict").alias("place"),
        F.concat(F.lit("(?s)^"), any_host, F.lit("(?![^/])"), loose_path).alias("pattern"),
        F.array_distinct(F.regexp_extract_all(bounded, F.lit(f"({WHOLE_WORD})"))).alias("words"))


def file_by_rarest_word(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """(word, place, pattern) of compiled rules, under the word of theirs that the fewest ``addresses`` hold."""
    words = rules.select(F.explode("words").alias("word")).distinct()
    counts = (addresses.select(F.explode("words").alias("word")).join(words, "word")
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    options = rules.select("place", "pattern", F.explode_outer("words").alias("word")).join(counts, "word", "left")
    rarest = F.min_by("word", F.struct(F.coalesce("n", F.lit(0)), "word"))
    return options.groupBy("place", "pattern").agg(F.coalesce(rarest, F.lit(ANY)).alias("word"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, the deciding ``rule`` (null if none fits) and its ``verdict`` (else ``default``).

    ``rules`` has the columns host, path and verdict (allow or block).  A null host or path means an empty one; a rule
    without host fits every host, one without path every path.  Rows without a verdict are no rules.  An address
    that is null or has no ``://`` has an empty host and path.  Columns that already have one of the four new names are
    replaced; all other columns and all rows, repeated ones too, stay as they are.  Rows are written out whole once, so
    leave page texts out of ``pages``.
    """
    new = ("host", "path", "rule", "verdict")
    kept = [c for c in pages.columns if c.lower() not in new]
    rows = stage(pages.select(F.struct(*kept).alias("page"), host_of(F.col(url)).alias("host"),
                              path_of(F.col(url)).alias("path"), F.monotonically_increasing_id().alias("row")), "urls")
    address = F.concat("host", "path")
    addresses = rows.select("row", address.alias("address"), F.array_distinct(F.concat(
        F.regexp_extract_all(address, F.lit(f"({WORD})")), F.array(F.lit(ANY)))).alias("words"))
    index = stage(file_by_rarest_word(stage(compile_rules(rules), "url-rules"), addresses), "url-rule-index")
    deciding = (addresses.select("row", "address", F.explode("words").alias("word")).join(index, "word")
                .filter(F.regexp_like("address", F.col("pattern")))
                .groupBy("row").agg(F.max("place").alias("place")))
    return rows.join(deciding, "row", "left").select(
        "page.*", "host", "path", F.col("place.rule").alias("rule"),
        F.coalesce("place.verdict", F.lit(default)).alias("verdict"))
