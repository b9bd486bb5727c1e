"""Rows for the text operators' tests."""

from __future__ import annotations

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None, langs=None, extra=False):
    """Documents with ids from 0; ``extra`` adds columns named like the operators' own."""
    rows = [(k, t, (langs or ["en"] * len(texts))[k], (sources or ["a"] * len(texts))[k],
             None if t is None else len(t)) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    if extra:
        docs = docs.selectExpr("*", *[f"'x' as {c}" for c in (
            "id key block tokens host failed row_id fingerprint component_id spans marks size part "
            "pass step kept score doc c origin").split()])
    return docs


def find(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


def smallest_reachable(ids, links):
    """Brute-force components: the smallest id that each can reach."""
    parent = {i: i for i in ids}
    for a, b in links:
        a, b = sorted((find(parent, a), find(parent, b)))
        parent[b] = a
    return {i: find(parent, i) for i in ids}
