from shoppulse.operators.graph import coupon_edges, device_account_components, merged_devices
from shoppulse.sources import read_table


def test_components_match_union_find(spark, small_dir):
    actions = read_table(spark, small_dir, "action_log")
    edges = [(r.mid, r.uid) for r in coupon_edges(actions).collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m, u in edges:
        parent[find(("m", m))] = find(("u", u))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    expected = {}
    for nodes in groups.values():
        mids = sorted(n[1] for n in nodes if n[0] == "m")
        uids = [n for n in nodes if n[0] == "u"]
        for m in mids:
            expected[m] = (mids[0], len(mids), len(uids))
    got = {r.mid: (r.component, r.devices, r.accounts)
           for r in device_account_components(actions).collect()}
    assert got == expected


def test_chain_of_devices_merges_with_little_data(spark):
    # made-up devices: each shares an account with the next one, so that all are one ring
    n = 600
    rows = [(f"m{k:04}", f"u{k + step:04}", "coupon") for k in range(n) for step in (0, 1)]
    links, moved = spark.createDataFrame([(f"m{k:04}", f"m{k + 1:04}") for k in range(n - 1)], "a string, b string"), []

    def stored(step):
        kept = step.localCheckpoint()
        moved.append(kept.count())
        return spark.createDataFrame(kept.collect(), kept.schema)

    found = merged_devices(links, stored).collect()
    assert len(found) == n and len({r.into for r in found}) == 1
    # a turn moves fewer rows than the one before
    assert sum(moved) < 8 * n
    rings = device_account_components(spark.createDataFrame(rows, "mid string, uid string, evid string")).collect()
    assert {(r.component, r.devices, r.accounts) for r in rings} == {("m0000", n, n + 1)} and len(rings) == n
