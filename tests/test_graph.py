"""Connected components against a brute-force union-find."""

from __future__ import annotations

import random

from deskhouse.operators.graph import components_of_groups


def union_find(memberships):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for node, grp in memberships:
        find(node)
        groups.setdefault(grp, []).append(node)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    out = {}
    for members in comps.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def test_components_match_union_find(spark):
    rng = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(300)]
    memberships = [(rng.choice(nodes), f"g{rng.randrange(220)}") for _ in range(420)]
    memberships += [(f"m{i}", f"chain{i}") for i in range(30)] + [(f"m{i + 1}", f"chain{i}") for i in range(30)]
    memberships += [("solo", "alone")]
    df = spark.createDataFrame(memberships, "node string, grp string")
    got = {r["node"]: (r["component"], r["component_size"]) for r in components_of_groups(df, "node", "grp").collect()}
    assert got == union_find(memberships)
