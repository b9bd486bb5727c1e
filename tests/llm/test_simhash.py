import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shoppulse.llm.components import connected_components, link_to_smallest
from shoppulse.llm.simhash import Ring, drop_near_duplicates, fingerprint, fingerprint_links, near_duplicate_groups
from shoppulse.session import work_dir

from .helpers import documents, smallest_reachable


def plain_fingerprint(text):
    """Bit by bit, without numpy."""
    words = [w for w in (text or "").translate({c: " " for c in range(9, 14)}).split(" ") if w]
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n\t", "one", "A b C", "a b c d", "Ünï Cödé\xa0X y z É e",
                                  "a b c d e f g h i", "x " * 300, "p\vq\fr\rs t\x1cu v w"])
def test_fingerprint_by_definition(text):
    assert fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def near_numbers(rng, groups, size, flips):
    out = set()
    for _ in range(groups):
        x = rng.getrandbits(64)
        for _ in range(size):
            out.add(x)
            for b in rng.sample(range(64), rng.randint(1, flips)):
                x ^= 1 << b
    return sorted(out)


@pytest.mark.parametrize("distance,cell_rows", [(1, 1000), (3, 1000), (4, 1000), (4, 3), (7, 1000)])
def test_links_connect_what_all_pairs_connect(spark, distance, cell_rows):
    numbers = near_numbers(random.Random(distance), 25, 8, distance + 2)
    signed = [n - (1 << 64) if n >> 63 else n for n in numbers]
    near = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) % (1 << 64)).bit_count() <= distance]
    links = fingerprint_links(spark.createDataFrame([(s,) for s in signed], "f long"), distance, cell_rows)
    pairs = [tuple(r) for r in links.collect()]
    assert smallest_reachable(signed, pairs) == smallest_reachable(signed, near)


def test_ring_finds_every_pair_within_the_distance():
    rng, ring = random.Random(5), Ring(4)
    for _ in range(3000):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(0, 4)):
            b ^= 1 << bit
        a, b = np.array([a], np.uint64), np.array([b], np.uint64)
        found = [s for s in range(ring.count) if ring.key(b, s)[0] in {k[0] for k in ring.near_keys(a, s)}
                 and len(ring.within(a, b, np.array([s])))]
        assert found


def test_the_edges_of_a_hub_are_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k"}
    before = {k: spark.conf.get(k) for k in settings}
    work_dir(spark)
    edges = spark.range(1, 60_000, numPartitions=8).selectExpr("if(id % 20 = 0, id, 0) u", "id * 7919 v")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        linked = link_to_smallest(edges)
        assert len(linked.collect()) == 59_999 + 3000
        assert "skew=true" in linked._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(k, k + 1) for k in range(0, 40)] + [(100, k) for k in range(101, 140)] + [(7000, 7000), (5, None)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 140)}}


def test_groups_of_documents_with_odd_rows(spark):
    base = " ".join(f"word{k}" for k in range(400))
    texts = [base, base, base + " end", "quite another text with words of its own", None, "", " ", base.upper()]
    docs = documents(spark, texts, extra=True)
    docs = docs.union(docs.where("doc_id = 3")).withColumn("doc_id", F.when(F.col("doc_id") != 5, F.col("doc_id")))
    rows = near_duplicate_groups(docs).collect()
    assert sorted((r["id"] is None, r["id"] or 0, r["component_id"]) for r in rows) == [
        (False, 0, 0), (False, 1, 0), (False, 2, 0), (False, 3, 3), (False, 3, 3), (False, 4, 4), (False, 6, 4),
        (False, 7, 0), (True, 0, 4)]


def test_one_document_of_each_group_stays(spark, tmp_path):
    text = "one text that comes several times in this small table"
    docs = documents(spark, [text, text, None, "a text of its own that is kept here", ""], extra=True)
    docs.union(docs).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3]
    no_ids = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert drop_near_duplicates(no_ids).count() == 3
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_the_same_documents_stay_when_files_are_split_anew(spark, tmp_path):
    texts = [" ".join(f"word{k // 2}x{j}" for j in range(30)) for k in range(80)]
    documents(spark, texts).repartition(8).write.parquet(str(tmp_path / "docs"))
    kept = drop_near_duplicates(spark.read.parquet(str(tmp_path / "docs")))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        assert sorted(r["doc_id"] for r in kept.collect()) == list(range(0, 80, 2))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
