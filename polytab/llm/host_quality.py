"""Quality rules judged per host: a host's failure rate, shrunk towards all hosts' rates, decides over its documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polytab.llm.text import stored, words_of

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PERCENT = 10
MAX_REPEATED_LINES_PERCENT = 50
TRUSTED_RATE = 0.01
REJECTED_RATE = 0.5


def _with_repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: how many of ``words`` lie in a 3-word window that the text holds at least twice.

    Window hashes are sorted together with their positions, so equal windows become neighbours. A repeated window covers
    three words, or as many as lie before the next repeated window. Each step is a column of its own: it is then
    computed once per row.
    """
    def is_repeated(key, i):
        def same(other):
            return F.coalesce(other["hash"] == key["hash"], F.lit(False))
        return same(F.get("sorted", i - 1)) | same(F.get("sorted", i + 1))

    def reach(at, i):
        return F.least(F.lit(3), F.coalesce(F.get("repeated", i + 1) - at, F.lit(3)))

    starts = F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0)))
    return (docs
            .withColumn("sorted", F.sort_array(F.transform(starts, lambda w, i: F.struct(
                F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at")))))
            .withColumn("repeated", F.sort_array(F.transform(F.filter("sorted", is_repeated), lambda key: key["at"])))
            .withColumn("n_repeat_words", F.aggregate(F.transform("repeated", reach), F.lit(0).cast("long"),
                                                      lambda total, n: total + n))
            .drop("sorted", "repeated"))


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  host_col: str = "source") -> DataFrame:
    """Measures of each whole text: ``id_col, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_lines``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = docs.select(F.col(id_col), F.col(host_col).alias("host"), words_of(F.col(text_col)).alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
                        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    return (_with_repeated_words(parts)
            .select(id_col, "host", F.size("words").cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    "n_repeat_words", F.size("lines").cast("long").alias("n_lines")))


def host_verdicts(measured: DataFrame) -> DataFrame:
    """``host, host_rate, host_verdict`` from rows with ``host`` and ``failed``.

    The beta prior is fitted to the hosts' own failure rates by their mean and the variance that chance alone
    doesn't explain. Hosts with few documents thus stay close to the common rate.
    """
    hosts = measured.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("bad"))
    rate = F.col("bad") / F.col("n")
    all_hosts = hosts.agg(F.sum("bad") / F.sum("n"), F.avg(rate * rate) - F.avg(rate) ** 2, F.avg(1 / F.col("n")),
                          F.sum("n")).first()
    mean, spread, per_host, total = (float(x or 0) for x in all_hosts)
    chance = mean * (1 - mean) * per_host
    strength = min(max(mean * (1 - mean) / (spread - chance) - 1, 1.0), total) if spread > chance else max(total, 1.0)
    shrunk = (F.col("bad") + mean * strength) / (F.col("n") + strength)
    return hosts.select("host", shrunk.alias("host_rate")).withColumn(
        "host_verdict", F.when(F.col("host_rate") > REJECTED_RATE, "rejected")
        .when(F.col("host_rate") <= TRUSTED_RATE, "trusted").otherwise("mixed"))


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        host_col: str = "source") -> DataFrame:
    """Measures, rule results and the final ``kept`` for every document.

    Base rules: at least 50 words, and at most half of them in repeated 3-word windows. Further rules: at most one
    symbol per ten words, and at most half of
    the lines repeated. Each host gets a verdict from its shrunk rate of
    documents that fail any rule:

    * ``rejected`` (over half): none of its documents is kept;
    * ``mixed``: documents that fail a further rule go;
    * ``trusted`` (at most 1 %): such documents count as outliers and stay.

    Documents that fail a base rule always go, so null and empty texts do. A null host is a host of its own. One row
    per input row; an empty table gives an empty result.
    """
    measured = text_measures(docs, id_col, text_col, host_col)
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    rule_failed = ((100 * F.col("n_symbols") > MAX_SYMBOLS_PERCENT * F.col("n_words"))
                   | (100 * F.col("n_dup_lines") > MAX_REPEATED_LINES_PERCENT * F.col("n_lines")))
    measured = stored(measured.withColumn("base_failed", base_failed).withColumn("rule_failed", rule_failed)
                      .withColumn("failed", F.col("base_failed") | F.col("rule_failed")), "quality-measures")
    hosts = host_verdicts(measured).withColumnRenamed("host", "verdict_host")
    kept = ~F.col("base_failed") & F.when(F.col("rule_failed"), F.col("host_verdict") == "trusted").otherwise(
        F.col("host_verdict") != "rejected")
    return (measured.join(hosts, F.col("host").eqNullSafe(F.col("verdict_host")), "left")
            .select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    kept.alias("kept"), "host", "rule_failed", "host_rate", "host_verdict"))
