import os

from tallystar.operators.graph import connected_groups, customer_identity_groups
from tallystar.sources.tables import Tables


def brute_force(records):
    """Union-find over every pair of records sharing a link value."""
    parent = {k: k for k, *_ in records}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i in range(1, len(records[0])):
        first = {}
        for rec in records:
            v = rec[i]
            if v is None:
                continue
            if v in first:
                a, b = find(first[v]), find(rec[0])
                parent[max(a, b)] = min(a, b)
            else:
                first[v] = rec[0]
    groups = {}
    for k, *_ in records:
        groups.setdefault(find(k), []).append(k)
    out = {}
    for members in groups.values():
        for k in members:
            out[k] = (min(members), len(members))
    return out


def test_long_chain_and_singletons(spark):
    # A chain alternating email and phone links, plus isolated rows and a null phone.
    rows = []
    for i in range(1, 41):
        rows.append((i, f"e{(i + 1) // 2}", f"p{i // 2}"))
    rows += [(100, "solo", None), (101, None, None), (102, "e3", None)]
    df = spark.createDataFrame(rows, "k long, e string, p string")
    got = {r[0]: (r[1], r[2]) for r in connected_groups(df, "k", ["e", "p"]).collect()}
    assert got == brute_force(rows)


def test_customer_groups_match_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    customer = Tables(spark, root)["dim_customer"]
    got = {r[0]: (r[1], r[2]) for r in customer_identity_groups(customer).collect()}
    recs = [(r["customer_key"], None if r["email"] is None else r["email"].strip().lower(), r["phone"])
            for r in customer.collect()]
    assert got == brute_force(recs)
