"""The processing-time join against a direct replay of its cache rules."""

import random

from shoppulse.operators.sales import processing_time_matches

from .helpers import T0, line, lines_df, order, orders_df

BATCH, EXPIRY = 5_000, 300_000


def replay(orders, lines):
    """Batch by batch, with an order cache and per-order line buffers."""
    events = {}
    for o in orders:
        events.setdefault(o["T"], []).append(("o", o))
    for li in lines:
        events.setdefault(li["T"], []).append(("l", li))
    order_cache, buffers, emitted = {}, {}, {}

    def emit(o, li, t):
        prev = emitted.get(li["id"])
        key = (t, li["seq"], o["seq"])
        if prev is None or prev[0] < key:
            emitted[li["id"]] = (key, o["id"], o["seq"], li["seq"])

    for t in sorted(events):
        batch = events[t]
        ids = {x["order_id"] if kind == "l" else x["id"] for kind, x in batch}
        for k in ids:
            os_ = [x for kind, x in batch if kind == "o" and x["id"] == k]
            ls_ = [x for kind, x in batch if kind == "l" and x["order_id"] == k]
            if os_:
                for o in os_:
                    for li in ls_:
                        emit(o, li, t)
                last = max(os_, key=lambda x: x["seq"])
                order_cache[k] = (last, t + EXPIRY)
                buf = buffers.get(k)
                if buf and buf[1] > t:
                    for li in buf[0]:
                        emit(last, li, t)
            else:
                buf = buffers.get(k)
                if not buf or buf[1] <= t:
                    buf = ([], 0)
                buffers[k] = (buf[0] + ls_, t + EXPIRY)
                cached = order_cache.get(k)
                if cached and cached[1] > t:
                    for li in ls_:
                        emit(cached[0], li, t)
    return {lid: tuple(map(str, pair)) for lid, (_, *pair) in emitted.items()}


def test_matches_replay(spark):
    rnd = random.Random(11)
    orders, lines, o_rows, l_rows = [], [], [], []
    for k in range(40):
        oid = str(k)
        base = T0 + k * 1_000_000
        for d in range(rnd.choice([0, 1, 1, 2, 5])):
            t = base + rnd.randrange(-400_000, 400_000)
            seq = k * 10 + d
            orders.append({"id": oid, "seq": seq, "T": t // BATCH * BATCH})
            o_rows.append(order(oid, t, seq=seq, status=str(seq)))
        for j in range(rnd.randrange(0, 5)):
            t = base + rnd.randrange(-700_000, 700_000)
            lid = f"{k}-{j % 3}"  # some lines come twice
            seq = 100_000 + k * 10 + j
            lines.append({"id": lid, "order_id": oid, "seq": seq, "T": t // BATCH * BATCH})
            l_rows.append(line(lid, oid, t, seq=seq, sku_id=str(seq)))
    expected = replay(orders, lines)
    got = processing_time_matches(orders_df(spark, o_rows), lines_df(spark, l_rows)).collect()
    assert expected and {r.order_detail_id: (r.order_id, r.order_status, r.sku_id) for r in got} == expected
