"""Quality rules for documents, and for the hosts that they come from.

Each document is measured by itself.  Failures are then counted by host.  A host with few
documents says little about itself, so its failure rate is drawn towards the rate of all hosts by
a beta prior that is fitted to them.  Hosts whose rate stays high lose all their documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keymend.llm.batches import fresh_name, read, stored

MIN_WORDS = 50
MAX_REPEATED = 0.5  # share of words in three-word windows that occur twice or more
MAX_SYMBOLS = 0.3  # symbols per word
MAX_DUPLICATE_LINES = 0.5  # share of lines equal to an earlier one
MAX_HOST_FAILURES = 0.8  # of a host's documents, after shrinking
MAX_STRENGTH = 1000.0  # documents that the prior weighs at most, so that a large host speaks for itself

WHITE = " \\t\\n\\x0B\\f\\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def free_prefix(frame: DataFrame) -> str:
    """A prefix that no column of ``frame`` has, for working columns."""
    prefix = "_rule"
    while any(c.lower().startswith(prefix) for c in frame.columns):
        prefix += "_"
    return prefix


def measure(documents: DataFrame, text_column: str = "text", prefix: str = "") -> DataFrame:
    """``documents`` with the measures of each text, their names behind ``prefix``.

    A null text measures 0 throughout.  Three-word windows are compared by 64-bit hashes within one
    text.  Sorting them with their positions puts equal ones side by side, so a text of n words
    takes n log n steps however often it repeats itself.
    """
    p = lambda name: f"{prefix}{name}"
    text = F.coalesce(F.col(text_column), F.lit(""))
    bare = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    frame = documents.withColumns(
        {
            p("words"): F.when(F.length(bare) > 0, F.split(bare, f"[{WHITE}]+")).otherwise(F.array().cast("array<string>")),
            p("lines"): F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{WHITE}]")),
            p("word_chars"): F.length(F.regexp_replace(text, f"[{WHITE}]+", "")).cast("long"),
            p("n_symbols"): F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        }
    )
    words = F.col(p("words"))
    window = lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))
    frame = frame.withColumns(
        {
            p("n_words"): F.size(words).cast("long"),
            p("n_lines"): F.size(p("lines")).cast("long"),
            p("n_dup_lines"): (F.size(p("lines")) - F.size(F.array_distinct(p("lines")))).cast("long"),
            p("windows"): F.sort_array(F.slice(F.transform(words, window), F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))),
        }
    ).drop(p("words"), p("lines"))
    windows = F.col(p("windows"))
    twice = lambda x, j: (x["h"] == F.get(windows, j + 1)["h"]) | ((j > 0) & (x["h"] == F.get(windows, j - 1)["h"]))
    frame = frame.withColumn(p("starts"), F.sort_array(F.transform(F.filter(windows, twice), lambda x: x["i"])))
    starts = F.col(p("starts"))
    covered = F.transform(starts, lambda s, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - s, F.lit(3))))
    return frame.withColumn(
        p("n_repeat_words"), F.aggregate(covered, F.lit(0).cast("long"), lambda total, x: total + x)
    ).drop(p("windows"), p("starts"))


def too_short_or_repetitive(prefix: str = ""):
    """The two rules that reject a document whatever else holds."""
    c = lambda name: F.col(f"{prefix}{name}")
    return (c("n_words") < MIN_WORDS) | (c("n_repeat_words") > MAX_REPEATED * c("n_words"))


def fails(prefix: str = ""):
    """Whether a measured document fails any rule."""
    c = lambda name: F.col(f"{prefix}{name}")
    return (
        too_short_or_repetitive(prefix)
        | (c("n_symbols") > MAX_SYMBOLS * c("n_words"))
        | (c("n_dup_lines") > MAX_DUPLICATE_LINES * c("n_lines"))
    )


def prior_strength(mean: float, variance: float | None, small: float) -> float:
    """How many documents the beta prior weighs, by the method of moments.

    ``mean`` and ``variance`` are those of the hosts' failure rates, and ``small`` is the mean of 1/n over
    their numbers of documents.  Rates of small hosts vary by chance alone; only what is left after
    subtracting that tells how much hosts differ.
    """
    chance = mean * (1 - mean)
    if not variance or chance <= 0 or small >= 1:
        return MAX_STRENGTH
    alike = (variance / chance - small) / (1 - small)  # correlation between documents of one host
    return min(MAX_STRENGTH, max(1.0, 1 / alike - 1)) if alike > 0 else MAX_STRENGTH


def rejected_hosts(judged: DataFrame, host: str, failed: str) -> DataFrame:
    """The hosts (column ``host``) whose shrunken failure rate is too high.

    ``judged`` has one row per document.  The prior has the mean of the hosts' rates and the strength
    that tells how far hosts differ beyond chance.
    Rows without a host are judged by themselves and belong to none.
    """
    counts = stored(
        judged.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(failed).cast("long")).alias("bad")),
        "hosts",
    )
    rate = F.col("bad") / F.col("n")
    mean, variance, small = counts.agg(F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n"))).first()
    mean = mean or 0.0
    strength = prior_strength(mean, variance, small or 1.0)
    shrunken = (F.col("bad") + F.lit(strength * mean)) / (F.col("n") + F.lit(strength))
    return stored(counts.where(shrunken > MAX_HOST_FAILURES).select("host"), "rejected-hosts")


def judge(documents: DataFrame, host: str = "source", text_column: str = "text") -> DataFrame:
    """Every row with its measures, ``base_failed`` and ``kept``.

    The measures of a document are stored once, without its text, and joined with the hosts'
    verdicts.  Repeated rows are judged alike, each on its own.  An empty table gives an empty result.
    Columns of ``documents`` keep their names; a new column whose name is taken gets a ``_`` at its end.
    """
    ids = [c for c in documents.columns if c not in (host, text_column)]
    rows = documents.select(F.struct(*ids).alias("row"), F.col(host).alias("host"), F.col(text_column).alias("text"))
    measured = stored(
        measure(rows).drop("text").withColumns({"base_failed": too_short_or_repetitive(), "failed": fails()}), "quality"
    )
    hosts = rejected_hosts(measured, "host", "failed").withColumn("bad_host", F.lit(True))
    kept = ~F.col("failed") & F.col("bad_host").isNull()
    own = [F.col("row")[c].alias(c) for c in ids]
    new = {**{m: F.col(m) for m in (*MEASURES, "base_failed")}, "kept": kept}
    return measured.join(hosts, "host", "left").select(*own, *(c.alias(fresh_name(documents, name)) for name, c in new.items()))


def keep_good(documents: DataFrame, host: str = "source", text_column: str = "text") -> DataFrame:
    """The rows of ``documents`` that pass the rules and whose host does, with all their columns.

    Repeated rows stay or go together, null and empty texts go, and an empty table stays empty.

    Texts are measured twice, once for the hosts and once to filter, rather than written or shuffled.
    """
    p = free_prefix(documents)
    only = documents.select(F.col(host).alias("host"), F.col(text_column).alias("text"))
    hosts = rejected_hosts(measure(only).select("host", fails().alias("failed")), "host", "failed")
    # A filter on an exploded column stays above the measures; else the optimizer would copy them into it.
    failed = F.explode(F.array(F.struct(fails(p).alias("failed")))).alias(f"{p}verdict")
    own = [F.col(f"`{c}`") for c in documents.columns]
    passing = measure(documents, text_column, p).select(*own, failed).where(~F.col(f"{p}verdict")["failed"]).select(*own)
    return passing.join(hosts, passing[host] == hosts["host"], "left_anti")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of each document."""
    result = judge(read(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return result.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
