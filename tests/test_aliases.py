"""Alias groups compared with a union-find over the same records."""

import random

from reviewlake.operators import aliases


def _union_find(sets):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s in sets:
        for x in s:
            parent.setdefault(x, x)
        for x in s[1:]:
            a, b = find(s[0]), find(x)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    out = {}
    for members in groups.values():
        root = min(members, key=lambda v: v.encode("utf-8"))
        for x in members:
            out[x] = (root, len(members))
    return out


def test_components_long_chain_hub_and_singletons(spark):
    rng = random.Random(5)
    sets = [[f"c{i:03d}", f"c{i + 1:03d}"] for i in range(60)]          # one long path
    sets += [["hub", f"h{i}"] for i in range(40)]                         # a hot identifier
    sets += [[f"r{rng.randint(0, 50)}", f"r{rng.randint(0, 50)}", f"r{rng.randint(0, 50)}"] for _ in range(30)]
    sets += [["lonely"], ["ｚ", "z"], ["日本", "c030"]]
    df = spark.createDataFrame([(s,) for s in sets], "ids array<string>")
    got = {r.identifier: (r.group_id, r.group_size) for r in aliases.alias_groups([df]).collect()}
    expected = _union_find([sorted(set(s)) for s in sets])
    assert got == expected


def test_identifier_sets_trim_and_skip_empty(spark):
    df = spark.createDataFrame([(" a ", "", None, "a", "　b")], "x string, y string, z string, w string, v string")
    ids = df.select(aliases.identifier_sets([df[c] for c in df.columns]).alias("ids")).collect()[0].ids
    assert ids == ["a", "b"]
