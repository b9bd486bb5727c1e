import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from shoppulse.llm import divergence
from shoppulse.llm.divergence import pair_excess, source_divergence

from .helpers import documents


def expected(docs, top=50):
    """The same by plain loops; ``docs`` holds (lang, source, text)."""
    docs = [tuple(x or "" for x in d) for d in docs]
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lower)
        counts[lang, source].update(terms)
        in_docs[lang].update(set(terms))
    rows = set()
    for lang in {d[0] for d in docs}:
        kept = [t for t, n in in_docs[lang].items() if n >= 30]
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        whole = sum(groups.values(), Counter())

        def price(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: price(c) for s, c in groups.items()}, price(whole)
        for s in groups:
            parts = {"pair": [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in groups if o != s],
                     "term": [(q[t] - p[s][t], t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t]]}
            for part, items in parts.items():
                for rank, (value, item) in enumerate(sorted(items), 1):
                    if part == "pair" or rank <= top:
                        rows.add((lang, s, part, item.decode(), -value, rank))
    return rows


def test_equals_plain_loops(spark, monkeypatch):
    monkeypatch.setattr(divergence, "TREE_TERMS", 7)
    pick = random.Random(3)
    words = ["Über", "ÄB", "é", "中文", "a1b", "x_y", "don't"] + [f"w{chr(97 + k)}{chr(97 + j)}" for k in range(9) for j in range(9)]
    docs = [(pick.choice(["en", "de", None]), pick.choice(["s1", "s2", "s3", "é", None]),
             " ".join(pick.choices(words, [1 / (k + 1) for k in range(len(words))], k=pick.randrange(40)))) for _ in range(700)]
    docs += [("en", "silent", None), ("en", "silent", ""), ("fr", "alone", "few words"), ("it", "one", "a"), ("it", "two", "b")]
    docs += [("en", "same", "Repeated row " * 50)] * 31
    table = documents(spark, [d[2] for d in docs], [d[1] for d in docs], [d[0] for d in docs], extra=True)
    found = [tuple(r) for r in source_divergence(table.repartition(3), top=20).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(docs, top=20)


def test_empty_table(spark):
    assert source_divergence(documents(spark, [])).count() == 0


def test_tree_equals_the_whole_matrix():
    draw = np.random.default_rng(5)
    for rows, columns, share in ((1, 5, 0.5), (20, 300, 0.02), (70, 90, 0.3), (3, 1, 1)):
        unused = draw.integers(1, 9, rows)
        listed = draw.random((rows, columns)) < share
        prices = np.where(listed, draw.integers(1, 99, (rows, columns)), unused[:, None])
        r, c = np.nonzero(listed)
        whole = np.abs(prices[:, None] - prices[None]).sum(2) - columns * np.abs(unused[:, None] - unused)
        assert (pair_excess(r, c, prices[r, c], unused) == np.triu(whole, 1)).all()


def test_counts_do_not_depend_on_the_parts(monkeypatch):
    texts = ["Wörter und Words, 12 sehr-lange " * 9, "", "und", " Und\n", "x" * 99] * 3
    docs = pa.record_batch({"lang": ["de"] * 15, "source": ["a", "b", "c"] * 5, "text": texts})

    def total():
        return sum(
            (Counter({(r["source"], r["term"], k): r[k] for k in ("n", "docs")})
             for part in divergence._count_terms(iter([docs.slice(2), docs.slice(0, 2)])) for r in part.to_pylist()), Counter())

    whole = total()
    assert whole["c", "und", "n"] == sum(t.lower().split().count("und") for t in texts[2::3])
    monkeypatch.setattr(divergence, "COUNTED_BYTES", 100)
    assert total() == whole
