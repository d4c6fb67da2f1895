"""Judge URLs by host-and-path rules.

A rule such as ``example.org/es/`` fits its host and every subdomain when the
URL's path starts with the rule's path; the longest fitting rule decides.

Each distinct URL is expanded into host-suffix and path-prefix expressions,
one for every combination of host labels and path length that some rule has, so
nothing that could match is left out and a long path is not cut at every
character.  Expressions meet rules in an equi-join on the first 32 bits of
their SHA-256 digest; the full digest then confirms the match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import lower_ascii

#: Rules are broadcast up to this many; more are joined by a shuffle.
BROADCAST_RULES = 100_000
PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return lower_ascii(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + F.lit(3), F.length(url))), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given as ``(verdict, host, path)`` as a DataFrame."""
    rows = [F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path"))
            for v, h, p in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    ``rules`` has ``verdict`` (``allow`` or ``block``), ``host`` and ``path``.
    Of several fitting rules the longest text wins, then the longer host; the
    same rule given with both verdicts blocks.  A URL that no rule fits has a
    null ``rule`` and the verdict ``default``.  A null URL, or one without
    ``://``, has an empty host and path and so fits no rule.  Repeated rows stay
    repeated.  Rules with a null or empty host are ignored.  Input columns that
    bear the name of an output column are replaced.
    """
    known = (rules.where("length(host) > 0 AND verdict IS NOT NULL")
             .select(lower_ascii(F.col("host")).alias("h"), F.coalesce("path", F.lit("")).alias("p"), "verdict")
             .select(F.concat("h", "p").alias("rule"), F.length("h").alias("host_length"), "verdict",
                     F.size(F.split("h", r"\.")).alias("labels"), F.length("p").alias("path_length"))
             .groupBy("rule", "host_length", "labels", "path_length").agg(F.max("verdict").alias("verdict"))
             .withColumn("digest", F.sha2("rule", 256))
             .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS)))
    # At most host labels x path lengths of the rules, whatever the number of URLs.
    shapes = [(r.labels, r.path_length) for r in known.select("labels", "path_length").distinct().collect()]

    judged = urls.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    if not shapes:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    small = known.count() <= BROADCAST_RULES
    wanted = F.array(*[F.struct(F.lit(n).alias("labels"), F.lit(m).alias("length")) for n, m in sorted(shapes)])
    fitting = F.filter(wanted, lambda s: (s["labels"] <= F.size(F.split("host", r"\."))) & (s["length"] <= F.length("path")))
    expression = F.transform(fitting, lambda s: F.concat(
        F.call_function("substring_index", F.col("host"), F.lit("."), -s["labels"]),
        F.substring(F.col("path"), F.lit(1), s["length"])))
    expanded = (judged.select("host", "path").distinct()
                .select("host", "path", F.explode(expression).alias("expression"))
                .select("host", "path", F.sha2("expression", 256).alias("url_digest"))
                .withColumn("prefix", F.substring("url_digest", 1, PREFIX_DIGITS)))
    best = (expanded.join(F.broadcast(known) if small else known, "prefix")
            .where("url_digest = digest")
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("length"), "host_length", "rule", "verdict")).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))
    return judged.join(best, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
