"""Document rules, and verdicts on hosts whose documents mostly fail them.

Each text is measured by built-in functions inside its own row.  Failures are
then counted per host; a host's failure rate is pulled towards that of all
hosts by a beta prior fitted to them, so that a few bad documents do not
condemn a small host; and the verdicts are joined back to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lendwise.llm.staging import staged
from lendwise.sources.tables import read_table

#: Documents of fewer words fail, and those with more than this percentage of their words in repeated windows.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Words of the windows whose repetition counts.
WINDOW = 3

#: A host is rejected when its shrunk failure rate reaches this.
REJECTED_RATE = 0.75


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_window_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words found twice or more among ``words``.

    Windows are sorted by hash together with their place.  Equal neighbours
    are repeats, and each repeat covers the words from its start, or from the
    end of the repeat before it, to its own end.
    """
    places = F.sequence(F.lit(0), F.size(words) - WINDOW)
    windows = F.transform(
        places, lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]).alias("h"), i.alias("i"))
    )

    def covered(s: Column) -> Column:
        same = lambda i, j: F.get(s, i)["h"] == F.get(s, j)["h"]
        repeats = F.filter(s, lambda x, i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)))
        return _let(
            F.sort_array(F.transform(repeats, lambda x: x["i"])),
            lambda p: F.aggregate(
                F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(x - F.get(p, i - 1), F.lit(WINDOW)))),
                F.lit(0).cast("long"),
                lambda total, n: total + n,
            ),
        )

    return F.when(F.size(words) > WINDOW, _let(F.sort_array(windows), covered)).otherwise(F.lit(0).cast("long"))


def document_measures(docs: DataFrame) -> DataFrame:
    """Measure each text of ``docs`` and apply the document rules.

    Returns the columns of ``docs``, whatever their names, as the struct
    ``row``, and beside it ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``.  A null text
    counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^ \t-\r]"))
    by_words = _let(
        F.regexp_extract_all(text, F.lit(r"[^ \t-\r]+"), F.lit(0)),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_window_words(words).alias("n_repeat_words"),
        ),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.inline(F.array(by_words)),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).withColumn("base_failed", failed)


def host_rates(measured: DataFrame) -> DataFrame:
    """Documents, failures and shrunk failure rate of each host (``row.source``; null is no host).

    The beta prior has the failure rate of all documents as its mean; its
    weight follows from how much more the hosts' rates differ than chance
    would make them.  Six sums reach the driver.
    """
    hosts = staged(
        measured.where("row.source IS NOT NULL")
        .groupBy(F.col("row.source").alias("host"))
        .agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed")),
        "hosts",
    )
    k, n, failed, squares, spread = hosts.agg(
        F.count("*"), F.sum("n"), F.sum("failed"), F.sum(F.col("n").cast("double") ** 2), F.sum(F.col("failed") ** 2 / F.col("n"))
    ).first()
    mean = (failed + 1) / (n + 2) if k else 0.5
    chance = mean * (1 - mean)
    free = n - squares / n - (k - 1) if k else 0
    alike = (spread - failed**2 / n - chance * (k - 1)) / (chance * free) if free > 0 else 0.0
    weight = 1 / min(max(alike, 1e-3), 0.5) - 1
    return hosts.withColumn("host_rate", (F.col("failed") + mean * weight) / (F.col("n") + weight))


def judged_documents(measured: DataFrame) -> DataFrame:
    """``measured`` (from ``document_measures``) with ``host_rate`` and ``kept``.

    A document is kept if it passes the document rules and its host's shrunk
    failure rate is below ``REJECTED_RATE``.  Documents of no host are judged
    by the document rules alone.  Hosts can be of any size and number: Spark
    chooses the join by the size of their table and splits hosts that hold
    many documents.
    """
    measured = staged(measured, "measures")
    hosts = staged(host_rates(measured).select("host", "host_rate"), "host-rates")
    accepted = F.coalesce(F.col("host_rate") < REJECTED_RATE, F.lit(True))
    return (
        measured.join(hosts, F.col("row.source") == F.col("host"), "left")
        .drop("host")
        .withColumn("kept", ~F.col("base_failed") & accepted)
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, whether it fails the document rules, and whether it is kept."""
    measured = document_measures(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    judged = judged_documents(measured.withColumn("row", F.col("row").dropFields("text")))
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate"
    )
