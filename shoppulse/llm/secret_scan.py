"""Secrets in texts: known forms, and strings that pass randomness tests and are not written text."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, functions as F

from ..session import work_dir

# Known forms: kind, pattern, the group whose length counts, and its least length.
FORMS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
]
KINDS = [form[0] for form in FORMS] + ["random"]
# Strings that may be encoded random bytes: long, without spaces, with letters and digits.
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
# Encodings by their letters, narrowest first.  Letters are numbered by their place.
ENCODINGS = [
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"),
]
# Share of written strings, for each range of lengths, among those called secrets.
FALSE_DISCOVERY_RATE = 0.05
# Strings that random bytes match or exceed in unevenness with less than this chance are not random.
UNEVEN = 1e-4
# Words that are counted beside those of the texts, which may be few.
COMMON_WORDS = """
the of and to in for is on that with are this from be or by not have all can will one new has more page time their other use
data user name file system service server client application version release update config configuration library package module
source build test image document report project account order product customer number value table index list string object
class function method request response session message error event process control manager network security access public
private local global default master station section country summer winter january march october december
"""
# Lengths are judged in ranges that double: 20 to 39, 40 to 79 and so on.
SHORTEST = 20
# p-values are counted in steps of a tenth of a power of ten.
STEPS = 10
REDACTED = "[secret]"

SPAN = "struct<start: int, rank: int, end: int>"


def _spans(text: Column, pattern: str, rank: int, group: int, least: int) -> Column:
    """Places of a pattern's leftmost matches whose ``group`` has at least ``least`` characters."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    # what lies between the matches gives their places
    sizes = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                         F.transform(whole, F.length).alias("all"), F.transform(counted, F.length).alias("part"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(done: Column, size: Column) -> Column:
        begin = done["at"] + size["gap"]
        end = begin + F.coalesce(size["all"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(size["part"] >= least, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    found = F.aggregate(sizes, start, step)["spans"]
    return F.when(F.rlike(text, F.lit(pattern)), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def _p_value(z: Column) -> Column:
    """Chance that a standard normal value is larger (a close approximation)."""
    tail = F.exp(-0.717 * F.abs(z) - 0.416 * z * z) / 2
    return F.when(z >= 0, tail).otherwise(1 - tail)


def _encoding(token: Column) -> Column:
    """Letters of the narrowest encoding that has all the token's letters."""
    letters = F.lit(ENCODINGS[-1][1])
    for pattern, alphabet in reversed(ENCODINGS[:-1]):
        letters = F.when(F.rlike(token, F.lit(pattern)), F.lit(alphabet)).otherwise(letters)
    return letters


def randomness(token: Column) -> Column:
    """Chance that random bytes in the token's encoding look as uneven as it does.

    The encoding is the narrowest that has all the token's letters.  Three
    tests are combined by Bonferroni's rule: chi-squared for even use of the
    alphabet, the number of runs of letters in its upper and lower half, and
    the correlation of neighbours.  A small value means that it is not random.
    """
    token = F.rtrim(token, F.lit("="))
    letters = _encoding(token)
    parts = F.struct(letters.alias("letters"), F.length(letters).cast("double").alias("k"),
                     F.length(token).cast("double").alias("n"), F.transform(
                         F.split(token, ""), lambda c: F.instr(letters, c).cast("double")).alias("places"))
    return F.element_at(F.transform(F.array(parts), lambda x: _battery(token, x)), 1)


def learn_writing(docs: DataFrame, text: str = "text") -> Column:
    """How written strings go on: log10 of each letter's chance after each other, as one array.

    Pairs of letters are counted in words of the texts.  A string can also
    start a new word anywhere, as joined words and names in camel case do.
    """
    plain = F.translate(F.lower(F.col(text)), "123456789", "0" * 9)
    words = (docs.select(F.explode(F.regexp_extract_all(plain, F.lit("[a-z0]+"), F.lit(0))).alias("word"))
             .where(F.rlike("word", F.lit(f"^([a-z]{{1,{SHORTEST - 1}}}|0+)$"))).groupBy("word").count())
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") + 1),
                        lambda at: F.substring(F.concat(F.lit(" "), "word", F.lit(" ")), at, F.lit(2)))
    counts = Counter({r["pair"]: r["n"] for r in words.select(F.explode(pairs).alias("pair"), "count")
                      .groupBy("pair").agg(F.sum("count").alias("n")).collect()})
    common = f" {' '.join(COMMON_WORDS.split())} "
    counts.update(a + b for a, b in zip(common, common[1:]))
    table = ",".join(f"{math.log10(p):.3f}" for p in _chances(counts))
    return F.split(F.lit(table), ",").cast("array<double>")


def _chances(counts: Counter[str]) -> list[float]:
    """Chance of each letter of the widest encoding at the start of a string, then after each letter."""
    signs = " 0abcdefghijklmnopqrstuvwxyz"
    totals = {a: sum(counts[a + b] for b in signs) for a in signs}
    start = {b: 0.8 * counts[" " + b] / totals[" "] + 0.2 * (b == "0") for b in signs}

    def sign(letter: str) -> str:
        return "0" if letter.isdigit() else letter.lower() if letter.isalpha() else " "

    def chance(before: str, letter: str) -> float:
        a, b = sign(before), sign(letter)
        follows = counts[a + b] / totals[a] if totals[a] else start[b]
        if before.islower() and letter.isupper():
            follows = start[b]
        upper = 0.1 if before.islower() else 0.3
        case = 1.0 if not letter.isalpha() else upper if letter.isupper() else 1 - upper
        alike = 10 if b == "0" else 4 if b == " " else 1
        return (0.9 * follows + 0.09 * start[b] + 0.01 / len(signs)) * case / alike

    letters = ENCODINGS[-1][1]
    return [chance(before, letter) for before in [" ", *letters] for letter in letters]


def written(token: Column, writing: Column) -> Column:
    """log10 of a p-value against written text of the token's length and encoding.

    It is the token's chance as written text over its chance as random bytes.
    Among written strings, this ratio is below p with a chance of at most p.
    """
    token = F.rtrim(token, F.lit("="))
    letters, one_case = F.lit(ENCODINGS[-1][1]), F.when(F.rlike(token, F.lit("[a-z]")), token).otherwise(F.lower(token))
    places = F.transform(F.split(one_case, ""), lambda c: F.instr(letters, c))
    chances = F.zip_with(F.concat(F.array(F.lit(0)), places), places, lambda a, b: F.coalesce(
        F.element_at(writing, a * len(ENCODINGS[-1][1]) + b), F.lit(0.0)))
    return F.least(F.lit(0.0), _total(chances) + F.length(token) * F.log10(F.length(_encoding(token)).cast("double")))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _battery(token: Column, x: Column) -> Column:
    k, n, places = x["k"], x["n"], x["places"]
    squares = _total(F.transform(F.split(x["letters"], ""), lambda c: F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2))))
    freedom = k - 1
    chi = F.greatest(k / n * squares - n, F.lit(0.0))
    # Wilson and Hilferty's transformation to a normal value
    even = (F.cbrt(chi / freedom) - 1 + 2 / (9 * freedom)) / F.sqrt(2 / (9 * freedom))
    halves = F.array_join(F.transform(places, lambda p: F.when(p > k / 2, "1").otherwise("0")), "")
    ones = F.length(F.replace(halves, F.lit("0"), F.lit(""))).cast("double")
    pairs = 2 * ones * (n - ones)
    runs = 1 + F.regexp_count(halves, F.lit("01")) + F.regexp_count(halves, F.lit("10"))
    spread = F.sqrt(F.greatest(pairs * (pairs - n) / (n * n * (n - 1)), F.lit(1e-9)))
    uneven_runs = F.when(pairs == 0, F.lit(9.0)).otherwise(F.abs(runs - pairs / n - 1) / spread)
    centred = F.transform(places, lambda p: p - (k + 1) / 2)
    follow = F.zip_with(centred, F.slice(centred, 2, n.cast("int")), lambda a, b: a * F.coalesce(b, F.lit(0.0)))
    serial = F.abs(_total(follow)) * 12 / (k * k - 1) / F.sqrt(n - 1)
    return F.least(F.lit(1.0), 3 * F.least(_p_value(even), 2 * _p_value(uneven_runs), 2 * _p_value(serial)))


def _marks(text: Column, writing: Column) -> Column:
    """Spans of the known forms, and the strings to test beside them: their place, range of lengths and p-value."""
    known = F.concat(*[_spans(text, pattern, rank, group, least)
                       for rank, (_, pattern, group, least) in enumerate(FORMS)])

    def tested(part: Column) -> Column:
        span, token = part["span"], part["token"]
        mixed = F.rlike(token, F.lit("[0-9]")) & F.rlike(token, F.lit("[A-Za-z]"))
        range_ = F.floor(F.log2((span["end"] - span["start"]) / SHORTEST)).cast("int")
        # steps count down from p = 1, rounded up
        step = F.when(randomness(token) >= UNEVEN, F.floor(-written(token, writing) * STEPS).cast("int")).otherwise(0)
        return F.struct(span.alias("span"), range_.alias("range"), F.when(mixed, step).alias("step"))

    def marked(found: Column) -> Column:
        # strings come from the matches, as cutting each out of the whole text would take text length times strings
        def parts(token: Column) -> Column:
            left = F.filter(_without(token["span"], found["known"]), lambda s: s["end"] - s["start"] >= SHORTEST)
            return F.transform(left, lambda s: F.struct(s.alias("span"), F.substring(
                token["string"], s["start"] - token["span"]["start"] + 1, s["end"] - s["start"]).alias("token")))

        tokens = F.transform(F.flatten(F.transform(found["tokens"], parts)), tested)
        return F.struct(found["known"].alias("known"), F.filter(tokens, lambda t: t["step"].isNotNull()).alias("tokens"))

    # an array of one, so that the places are found once
    strings = F.zip_with(_spans(text, TOKEN, len(FORMS), 0, SHORTEST), F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)),
                         lambda span, string: F.struct(span.alias("span"), string.alias("string")))
    found = F.struct(F.array_sort(known).alias("known"), strings.alias("tokens"))
    return F.element_at(F.transform(F.array(found), marked), 1)


def _without(token: Column, known: Column) -> Column:
    """What is left of a token's span beside the known forms, which are in order."""
    def piece(start: Column, end: Column) -> Column:
        return F.array(F.struct(start.alias("start"), token["rank"].alias("rank"), end.alias("end")))

    def cut(done: Column, span: Column) -> Column:
        parts = F.when(span["start"] > done["at"], F.concat(done["parts"], piece(done["at"], span["start"]))).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts"))

    inside = F.filter(known, lambda s: (s["start"] < token["end"]) & (token["start"] < s["end"]))
    start = F.struct(token["start"].alias("at"), F.array().cast(f"array<{SPAN}>").alias("parts"))
    return F.aggregate(inside, start, cut, lambda done: F.concat(done["parts"], piece(done["at"], token["end"])))


def secret_steps(marks: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> dict[int, int]:
    """For each range of lengths, the step from which a string counts as a secret.

    Benjamini and Hochberg's procedure over all strings of the range: among
    the strings called secrets, a share of at most ``rate`` is written text.
    ``marks`` has one column, ``marks``; only counts by range and step, which
    are few, reach the driver.
    """
    counts = (marks.select(F.explode("marks.tokens").alias("t")).groupBy("t.range", "t.step").count().collect())
    total, steps = {}, {}
    for row in counts:
        total[row["range"]] = total.get(row["range"], 0) + row["count"]
    seen: dict[int, int] = {}
    for row in sorted(counts, key=lambda r: -r["step"]):
        seen[row["range"]] = seen.get(row["range"], 0) + row["count"]
        if 10 ** (-row["step"] / STEPS) <= rate * seen[row["range"]] / total[row["range"]]:
            steps[row["range"]] = row["step"]
    return steps


def _secrets(marks: Column, steps: dict[int, int]) -> Column:
    """All secrets' spans in order."""
    def random(token: Column) -> Column:
        step = F.lit(1 << 30)
        for length, first in steps.items():
            step = F.when(token["range"] == length, first).otherwise(step)
        return token["step"] >= step

    added = F.transform(F.filter(marks["tokens"], random), lambda t: t["span"])
    return F.array_sort(F.concat(marks["known"], added))


def _join(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Secrets of every text.

    Returns one row for each document: ``doc_id``; ``n_assign``, ``n_access``
    and ``n_hex``, the secrets of the known forms; ``base_sha256``, a hash of
    their places; and ``spans``, the places of all secrets as
    ``kind:start:end`` in code points (end exclusive), joined by commas.
    Other strings of 20 or more letters and digits are secrets of the kind
    ``random`` if they pass the randomness tests and are not written text.  A
    null text has no secrets.
    """
    work_dir(docs.sparkSession)
    writing = learn_writing(docs, text)
    marks = docs.select(F.col(doc_id).alias("doc_id"),
                        _marks(F.coalesce(F.col(text), F.lit("")), writing).alias("marks")).checkpoint()
    known = F.array_sort(F.col("marks.known"))
    ranks = F.transform(known, lambda s: s["rank"])
    number = [(F.size(ranks) - F.size(F.array_remove(ranks, k))).cast("long").alias(f"n_{kind}")
              for k, (kind, *_) in enumerate(FORMS)]
    return marks.select("doc_id", *number, F.sha2(_join(known), 256).alias("base_sha256"),
                        _join(_secrets(F.col("marks"), secret_steps(marks, rate))).alias("spans"))


def redact_secrets(docs: DataFrame, text: str = "text", rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``; all else stays as it is.

    ``docs`` is read three times: to count letters, to judge the strings of the whole table, and to replace.
    """
    marks = _marks(F.coalesce(F.col(text), F.lit("")), learn_writing(docs, text))
    steps = secret_steps(docs.select(marks.alias("marks")), rate)
    spans = F.element_at(F.transform(F.array(marks), lambda m: _secrets(m, steps)), 1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(done: Column, span: Column) -> Column:
        before = F.substring(F.col(text), done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        more = F.when(span["start"] < done["at"], F.array().cast("array<string>")).otherwise(F.array(before, F.lit(REDACTED)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["parts"], more).alias("parts"))

    def rebuilt(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(F.col(text), done["at"] + 1, F.length(text)))

    # an array of one or no list of spans, so that they are found once
    return docs.withColumn(text, F.coalesce(F.get(F.transform(
        F.filter(F.array(spans), lambda s: F.size(s) > 0), lambda s: F.aggregate(s, start, cut, rebuilt)), F.lit(0)), F.col(text)))
