"""Document quality rules, backed by the record of the host a document is from.

Every document is measured and held against the strictest rules.  Failures are
then counted per host and each host's failure rate is shrunk towards the corpus
by a beta prior fitted to all hosts, so that a host seen a few times is not
condemned on thin evidence.  The rate sets the limits for the host's documents:
from the lenient ones where nothing fails to the strictest where most fails.
Documents that pass the strictest rules stay wherever they come from.

All measures are built-in column functions in one projection over the text:
no shuffle carries text, and hosts are aggregated map-side first, so a host
holding a third of all documents is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..sources.storage import ensure_checkpoint_dir
from .columns import WORD, let, total, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_SYMBOLS_PERCENT = 20
MAX_DUP_LINES = 10
# The limits tighten with a host's failure rate and are down to these at HOST_FAILURE_RATE.
STRICT_REPEAT_PERCENT = 30
STRICT_SYMBOLS_PERCENT = 10
STRICT_DUP_LINES = 5
HOST_FAILURE_RATE = 0.7

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeat_words(tokens: Column) -> Column:
    """Number of words inside 3-word windows that occur at least twice.

    Each window is one long: its hash with the window's position in the low
    bits (as many as the text needs).  Sorted, equal windows are neighbours;
    the covered words are the union of ``[p, p + 2]``.
    """

    def covered(found: Column, span: Column) -> Column:
        def repeated(x: Column, j: Column) -> Column:
            same = lambda k: x.bitwiseOR(span).eqNullSafe(F.get(found, k).bitwiseOR(span))
            return same(j + 1) | same(j - 1)

        return let(
            F.sort_array(F.transform(F.filter(found, repeated), lambda x: x.bitwiseAND(span))),
            lambda at: total(F.transform(at, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(at, j + 1) - p, F.lit(3))))),
        )

    def windows(w: Column) -> Column:
        def packed(span: Column) -> Column:
            def one(i: Column) -> Column:
                hashed = F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
                return hashed.bitwiseOR(span).bitwiseXOR(span - i)

            return let(F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), one)), lambda x: covered(x, span))

        low_bits = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(w)))) - 1
        return F.when(F.size(w) > 3, let(low_bits, packed))

    return F.coalesce(let(tokens, windows), F.lit(0).cast("long"))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``MEASURES``, replacing columns of those names.

    ``n_words`` and ``word_chars`` count words and the code points in them,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank
    lines equal to an earlier one, and ``n_repeat_words`` the words in 3-word
    windows that occur twice or more.  A null text counts as empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(WORD))

    def measures(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.size(F.regexp_extract_all(body, F.lit(r"[#*$%&|<>]"), F.lit(0))).cast("long").alias("n_symbols"),
            let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
            _repeat_words(w).alias("n_repeat_words"),
        )

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in MEASURES]
    measured = docs.select(*kept, let(words(F.col(text)), measures).alias("__measures"))
    return measured.select(*kept, *[F.col(f"__measures.{m}").alias(m) for m in MEASURES])


def base_failed() -> Column:
    """Too short, or mostly repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def failed(strictness: Column) -> Column:
    """Whether a document breaks a rule, with limits from lenient (0) to strictest (1)."""
    limit = lambda most, least: most - strictness * (most - least)
    return (
        base_failed()
        | (100 * F.col("n_repeat_words") > limit(MAX_REPEAT_PERCENT, STRICT_REPEAT_PERCENT) * F.col("n_words"))
        | (100 * F.col("n_symbols") > limit(MAX_SYMBOLS_PERCENT, STRICT_SYMBOLS_PERCENT) * F.col("n_words"))
        | (F.col("n_dup_lines") > limit(MAX_DUP_LINES, STRICT_DUP_LINES))
    )


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """``__host, host_failure_rate`` for every host, shrunk by an empirical beta prior.

    A failure is a document that breaks any of the strictest rules.  The prior has the mean and (by moments) the spread of the hosts' own
    rates; with one host, or hosts that all agree, it weighs as one document.
    """
    hosts = measured.groupBy(F.col(f"`{host}`").alias("__host")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(failed(F.lit(1.0)).cast("long")).alias("k")
    )
    overall = hosts.agg(
        (F.sum("k") / F.sum("n")).alias("m"), F.coalesce(F.var_samp(F.col("k") / F.col("n")), F.lit(0.0)).alias("v")
    ).select("m", F.when(F.col("v") > 0, F.greatest(F.lit(1.0), F.col("m") * (1 - F.col("m")) / F.col("v") - 1)).otherwise(1.0).alias("weight"))
    prior = overall.select(F.struct("m", "weight").alias("prior"))
    return hosts.select("*", prior.scalar().alias("prior")).select(
        "__host",
        ((F.col("k") + F.col("prior.m") * F.col("prior.weight")) / (F.col("n") + F.col("prior.weight"))).alias("host_failure_rate"),
    )


def judge(measured: DataFrame, rates: DataFrame, host: str) -> DataFrame:
    """Add ``base_failed``, ``host_failure_rate`` and ``kept`` to measured documents."""
    kept = [F.col(f"`{c}`") for c in measured.columns if c not in ("base_failed", "host_failure_rate", "kept")]
    joined = measured.select(*kept).join(rates, F.col(f"`{host}`").eqNullSafe(F.col("__host")), "left")
    strictness = F.least(F.lit(1.0), F.col("host_failure_rate") / HOST_FAILURE_RATE)
    return joined.select(
        *kept,
        base_failed().alias("base_failed"),
        "host_failure_rate",
        (~failed(strictness)).alias("kept"),
    )


def keep_good(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass, with their own columns.

    The text is measured twice, once for the hosts and once for the verdicts:
    with up to some hundred thousand hosts, whose rates are sent to the texts,
    that moves no text between executors.  An empty table stays empty, equal
    rows share one verdict, and documents without a host form one host.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rates = broadcast_if_small(host_rates(measure(docs.select(host, text), text), host).checkpoint())
    return judge(measure(docs.withColumn("__own", F.struct("*")), text), rates, host).filter("kept").select("__own.*")
