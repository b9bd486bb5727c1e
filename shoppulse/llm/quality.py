"""Quality rules for documents and for the hosts they come from."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, functions as F

from ..session import work_dir
from .runs import lookup

MIN_WORDS = 10
# Words in repeated five-word windows, and symbols or shouts (!!), for each hundred words, at most.
MAX_REPEATED = 20
MAX_FLAWS = 10
# A host loses all its documents if more than this share of them is expected to fail.
MAX_HOST_FAILURES = 0.5

WINDOW = 5
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_shouted"]


def repeated_words(words: list[bytes]) -> int:
    """Words in windows of five that the list has at least twice, the first time included."""
    windows = list(zip(*(words[k:] for k in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    number = Counter(windows)
    total = end = 0
    for start, window in enumerate(windows):
        if number[window] > 1:
            total += start + WINDOW - max(start, end)
            end = start + WINDOW
    return total


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for a text; all 0 if it is null.

    Words are what ASCII white space separates.  A repeated line has a word
    and equals an earlier line.
    """
    text = text or ""
    words = text.encode().split()
    lines = text.split("\n")
    repeated = 0
    if len(set(lines)) < len(lines):
        repeated = sum(n - 1 for line, n in Counter(lines).items() if line.strip(SPACES))
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), repeated,
            repeated_words(words), text.count("!!"))


def measured(text: str) -> Column:
    """A struct of the ``COUNTS`` of a text column.

    Texts go to Python a hundred at a time.  Arrow's batches hold thousands of
    whole texts, and the rows that wait for them take as much memory again.
    """
    return F.udf(measure, ", ".join(f"{name} long" for name in COUNTS), useArrow=False)(text)


def _base_failed(c: Column) -> Column:
    return (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEATED * c["n_words"])


def _flaws(c: Column) -> Column:
    """Symbols or shouts, whichever are more, times a hundred."""
    return 100 * F.greatest(c["n_symbols"], c["n_shouted"])


def _failed(c: Column) -> Column:
    """Whether a document counts as a failure of its host."""
    return _base_failed(c) | (_flaws(c) > MAX_FLAWS * c["n_words"])


def _kept(c: Column, host_failures: Column) -> Column:
    """The verdict: the more a host's documents fail, the fewer flaws any of them may have.

    The full ``MAX_FLAWS`` are allowed where none is expected to fail, none at
    ``MAX_HOST_FAILURES``, and beyond that no document stays.  A document
    without a host is judged by itself.
    """
    allowed = MAX_FLAWS * (1 - F.coalesce(host_failures, F.lit(0.0)) / MAX_HOST_FAILURES)
    return ~_base_failed(c) & (_flaws(c) <= allowed * c["n_words"])


def host_failure_rates(rows: DataFrame) -> DataFrame:
    """The share of each host's documents that is expected to fail: ``host`` and ``host_failures``.

    ``rows`` has ``host`` and ``failed``.  Each host's rate of failures is
    shrunk towards that of all hosts by a beta prior, fitted to the hosts'
    rates by their mean and variance: a host with few documents is hardly
    judged by them.  Documents without a host are left out.
    """
    hosts = (rows.where("host is not null").groupBy("host")
             .agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("bad")).checkpoint())
    rate = F.col("bad") / F.col("n")
    mean, variance, noise = hosts.agg(F.sum("bad") / F.sum("n"), F.var_pop(rate), F.avg(1 / F.col("n"))).first()
    if not mean or mean == 1:
        alpha, beta = (mean or 0.0), 1 - (mean or 0.0)
    else:
        spread = mean * (1 - mean)
        # what hosts differ by beyond the chance of drawing their documents
        between = min(max(variance - spread * noise, spread * 1e-3), spread * 0.5)
        alpha, beta = mean * (spread / between - 1), (1 - mean) * (spread / between - 1)
    return hosts.select("host", ((F.col("bad") + alpha) / (F.col("n") + alpha + beta)).alias("host_failures"))


def judge_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Counts and verdict for every document.

    Returns ``doc_id``, the counts, ``base_failed`` (too short or too
    repetitive), ``host_failures`` (the share of its host's documents that is
    expected to fail; null without a host) and ``kept``, which follows from
    both.  A null text has no words, so it fails.
    """
    work_dir(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), measured(text).alias("c")).checkpoint()
    hosts = host_failure_rates(rows.select("host", _failed(F.col("c")).alias("failed")))
    return lookup(rows, hosts, "host").select(
        "doc_id", "c.*", _base_failed(F.col("c")).alias("base_failed"), "host_failures",
        _kept(F.col("c"), F.col("host_failures")).alias("kept"))


def keep_good_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps.

    Texts are measured twice, for the hosts and for the result.
    """
    work_dir(docs.sparkSession)
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(host).alias("host"), measured(text).alias("c"))
    hosts = host_failure_rates(rows.select("host", _failed(F.col("c")).alias("failed")))
    return lookup(rows, hosts, "host").where(_kept(F.col("c"), F.col("host_failures"))).select("doc.*")
