"""Shards, mixtures, quality rules and the queries over stored tables."""

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoppulse.llm import queries
from shoppulse.llm.mixture import mix_sources, source_exponent
from shoppulse.llm.quality import host_failure_rates, judge_documents, keep_good_documents, measure
from shoppulse.llm.shards import byte_shards

from .helpers import documents


def test_shards_are_contiguous_and_nearly_equal(spark):
    rng = random.Random(1)
    texts = ["é" * rng.choice([0, 3, 50, 400]) for _ in range(900)] + [None] * 100 + ["same"] * 500
    docs = documents(spark, texts, extra=True).repartition(7)
    rows = byte_shards(docs).orderBy("doc_id").collect()
    sizes = [len((t or "").encode()) + 8 for t in texts]
    assert [r["size"] for r in rows] == sizes and [r["doc_id"] for r in rows] == list(range(1500))
    shards = [r["shard"] for r in rows]
    assert shards == sorted(shards) and set(shards) == set(range(24))
    total = Counter()
    for r in rows:
        total[r["shard"]] += r["size"]
    assert max(total.values()) - min(total.values()) <= 2 * max(sizes)
    for k in range(24):
        assert [r["slot"] for r in rows if r["shard"] == k] == list(range(shards.count(k)))


def test_shards_of_one_repeated_row_and_of_nothing(spark):
    docs = documents(spark, ["x"]).withColumn("doc_id", F.lit(None).cast("long")).crossJoin(spark.range(480)).drop("id")
    assert sorted(Counter(r["shard"] for r in byte_shards(docs).collect()).values()) == [20] * 24
    assert byte_shards(docs.limit(0)).count() == 0


def test_exponent_meets_its_target(spark):
    shares = [0.6, 0.3, 0.1]
    sources = spark.createDataFrame([(s,) for s in shares], "share double")
    assert source_exponent(sources, max_repeats=6.1) == 0
    e = source_exponent(sources, max_repeats=2)
    assert (0.6 / 0.1) ** (1 - e) == pytest.approx(2)
    e = source_exponent(sources, target_entropy=0.5)
    weights = [s ** e / sum(x ** e for x in shares) for s in shares]
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(0.5) and e > 1


def test_mixture_repeats_small_sources_and_loses_nothing(spark):
    sources = ["big"] * 1500 + ["middle"] * 600 + [None] * 300
    docs = documents(spark, [f"text {k} of words" if k % 50 else None for k in range(2400)], sources=sources, extra=True)
    rows = mix_sources(docs, blocks=64).select("doc.*", F.col("pass").alias("use"), F.col("step").alias("at")).collect()
    uses = Counter(r["doc_id"] for r in rows)
    assert len(uses) == 2400 and set(uses.values()) == {1, 2}
    number = Counter(r["source"] for r in rows)
    assert number["big"] == 1500 and number[None] == pytest.approx(600, rel=0.03) and 600 < number["middle"] < 1200
    early = Counter(r["source"] for r in rows if r["at"] < 500)
    assert all(early[s] == pytest.approx(n / 2, rel=0.15) for s, n in number.items())
    less = mix_sources(docs, blocks=64, budget=3000)
    assert less.count() < 1000 and mix_sources(docs.limit(0)).count() == 0


def plain_measure(text):
    """Counts by their definitions, word by word."""
    text = text or ""
    words, symbols = [], 0
    for c in "".join(" " if ord(c) in (32, *range(9, 14)) else c for c in text).split(" "):
        words += [c] if c else []
    symbols = sum(c in "#*$%&|<>" for c in text)
    lines = text.split("\n")
    dup = sum(line in lines[:k] and bool(line.strip(" \t\n\v\f\r")) for k, line in enumerate(lines))
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    inside = {j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(k, k + 5)}
    return len(words), sum(map(len, words)), symbols, dup, len(inside)


def test_counts_by_definition():
    rng = random.Random(3)
    for text in [None, "", " ", *("".join(rng.choices(["a ", "b ", "é\x1c ", "\n", " \n", "c|", "a b\n", "\xa0", "\v"], k=rng.randint(1, 60)))
                                  for _ in range(500))]:
        assert measure(text)[:5] == plain_measure(text)


GOOD = "this text has more than ten words and none of them is in any way strange"


def test_verdicts_of_documents_and_hosts(spark):
    texts = [GOOD] * 60 + ["short"] * 45 + [GOOD] * 5 + [None, "short"] + [GOOD + " a" + "#" * 9] + [GOOD]
    sources = ["fine"] * 60 + ["bad"] * 50 + ["fine", "tiny", None, None]
    docs = documents(spark, texts, sources=sources, extra=True)
    rows = {r["doc_id"]: r for r in judge_documents(docs).collect()}
    assert [rows[k]["kept"] for k in (0, 60, 105, 110, 111, 112, 113)] == [True, False, False, False, False, False, True]
    assert rows[110]["base_failed"] and not rows[105]["base_failed"] and not rows[112]["base_failed"]
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [*range(60), 113]
    assert judge_documents(docs.limit(0)).count() == 0 and keep_good_documents(docs.limit(0)).count() == 0


def test_a_host_with_one_failure_is_not_judged_by_it(spark):
    rows = [(f"h{k}", j < 2) for k in range(30) for j in range(20)] + [("one", True)]
    rates = dict(host_failure_rates(spark.createDataFrame(rows, "host string, failed boolean")).collect())
    assert rates["h0"] == pytest.approx(0.1, abs=0.02) and rates["h0"] < rates["one"] < 0.5


def plain_verdicts(texts, hosts):
    """Counts, shrunk host rates and verdicts, document by document."""
    found = [(*plain_measure(t), (t or "").count("!!")) for t in texts]
    base = [n < 10 or 100 * again > 20 * n for n, _, _, _, again, _ in found]
    flaws = [max(symbols, shouts) / n if n else 0 for n, _, symbols, _, _, shouts in found]
    size, bad = Counter(h for h in hosts if h), Counter()
    for h, b, f in zip(hosts, base, flaws):
        bad[h] += h is not None and (b or f > 0.1)
    mean = sum(bad[h] for h in size) / sum(size.values())
    rates = [bad[h] / n for h, n in size.items()]
    center, noise = sum(rates) / len(rates), sum(1 / n for n in size.values()) / len(size)
    variance = sum((r - center) ** 2 for r in rates) / len(rates)
    spread = mean * (1 - mean)
    weight = spread / min(max(variance - spread * noise, spread / 1000), spread / 2) - 1
    expected = {h: (bad[h] + mean * weight) / (n + weight) for h, n in size.items()}
    return [not b and f <= 0.1 * (1 - expected.get(h, 0) / 0.5) for h, b, f in zip(hosts, base, flaws)]


def test_hosts_decide_how_many_flaws_a_document_may_have(spark):
    rng = random.Random(8)
    share = {"good": 0.0, "fair": 0.2, "poor": 0.4, "worst": 0.9, None: 0.5}
    hosts = [rng.choice(list(share)) for _ in range(1500)]
    # unlike words, so that no window repeats, with up to 9 symbols for each hundred of them
    texts = ["short" if rng.random() < share[h] else " ".join([*(f"w{k}" for k in range(100)), "#" * rng.randrange(10)]) for h in hosts]
    kept = [r["kept"] for r in judge_documents(documents(spark, texts, sources=hosts, extra=True)).orderBy("doc_id").collect()]
    assert kept == plain_verdicts(texts, hosts)
    flawed = [h for h, t, k in zip(hosts, texts, kept) if k and t.count("#") > 6]
    assert {"good", None} == set(flawed) and "worst" not in {h for h, k in zip(hosts, kept) if k}
    assert {"fair", "poor"} <= {h for h, k in zip(hosts, kept) if k}


@pytest.mark.parametrize("name", ["page_main_text", "vector_groups", "document_languages", "document_shards", "document_groups",
                                  "document_pieces", "document_toxicity", "document_secrets", "document_quality"])
def test_queries_return_a_row_for_each_input_row(spark, odd_dir, name):
    table = {"page": "pages", "vector": "embeddings"}.get(name.split("_")[0], "documents")
    found = getattr(queries, name)(spark, odd_dir)
    key = found.columns[0]
    expected = spark.read.parquet(os.path.join(odd_dir, f"{table}.parquet")).select(key)
    assert found.select(key).exceptAll(expected).count() == 0 and found.count() == expected.count()


def test_mixture_query(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    found = queries.source_mixture(spark, small_dir)
    assert found.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_quality_rules_hand_few_whole_texts_to_python_at_once(spark, capsys):
    from shoppulse.llm.quality import measured

    spark.createDataFrame([("a b",)], "text string").select(measured("text")).explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
