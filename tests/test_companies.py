"""Companies found through shared names and pages."""

import datetime as dt

from hirescope.operators import companies
from hirescope.operators.components import connected_groups
from hirescope.sources import tables
from tests.support import data_dir


def test_a_long_chain_is_one_group(spark):
    links = [(f"n{i:02}", f"n{i + 1:02}") for i in range(59)] + [("x", "y"), ("y", "x"), ("z", "z")]
    groups = connected_groups(spark.createDataFrame(links, "a string, b string").repartition(5))
    assert {r.node: r.smallest for r in groups.collect()} == {**{f"n{i:02}": "n00" for i in range(60)}, "x": "x", "y": "x"}
    assert groups.count() == 62 and connected_groups(groups.limit(0).toDF("a", "b")).count() == 0


def test_postings_are_counted_per_company(spark):
    groups = connected_groups(spark.createDataFrame([("n:A", "h:1"), ("n:(A)", "h:1"), ("n:(A)", "h:2"), ("n:B", "h:3")], "a string, b string"))
    rows = {1: [("A", "p"), ("(A)", "p"), ("(A)", "q"), ("B", "r"), ("C", "s"), ("C", "t"), (None, "u"), ("C", None)], 2: [("A", "p"), ("(A)", "q")]}
    postings = spark.createDataFrame([(dt.date(2025, 3, d), *r) for d, made in rows.items() for r in made], "snapshot_date date, company_name string, id string")
    result = companies.company_postings_by_entity(postings, groups).collect()
    assert {(r.snapshot_date.day, *r[1:]) for r in result} == {
        (1, "(A)", "1", 2, 2, 1), (1, "C", None, 1, 2, 1), (1, "B", "3", 1, 1, 3), (2, "(A)", "1", 2, 2, 1),
    }


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for name, href in pairs:
        parent[find(("n", name))] = find(("h", href))
    return find


def test_company_entities_match_union_find(spark):
    folder = data_dir("odd")
    responses, items = tables.read_responses(spark, folder), tables.read_feed_items(spark, folder)
    ok = {r[0] for r in responses.where("status = 200").select("response_id").collect()}
    facts = [
        (r.response_id, r.item_no, r.id, r.company.detail.name if r.company and r.company.detail else None,
         r.company.detail.href if r.company and r.company.detail else None)
        for r in items.select("response_id", "item_no", "id", "company").collect()
        if r.response_id in ok
    ]
    facts = list({(a, b): (a, b, c, d, e) for a, b, c, d, e in facts}.values())
    find = _components([(n, h) for _, _, _, n, h in facts if n is not None and h is not None])
    members = {}
    for _, _, pid, name, href in facts:
        for node in ([("n", name)] if name is not None else []) + ([("h", href)] if href is not None else []):
            members.setdefault(find(node), set()).add(node)
    postings = {}
    for _, _, pid, name, href in facts:
        node = ("n", name) if name is not None else (("h", href) if href is not None else None)
        if node is not None and pid is not None:
            postings.setdefault(find(node), set()).add(pid)
    want = {}
    for name in {n for _, _, _, n, _ in facts if n is not None}:
        root = find(("n", name))
        hrefs = sorted(v for k, v in members[root] if k == "h")
        want[name] = (hrefs[0] if hrefs else None, len(postings.get(root, ())))
    got = {r.company_name: (r.entity, r.entity_postings) for r in companies.company_entities(responses, items, companies.company_groups(responses, items)).collect()}
    assert got == want
