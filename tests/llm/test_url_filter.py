from pyspark.sql import functions as F

from hirescope.llm import url_filter
from hirescope.llm.url_filter import Rule

SCHEMA = "page_id long, url string, known int, host string"


def judge(spark, rows, rules=(), **options):
    pages = spark.createDataFrame([(i, url, known, "clash") for i, (url, known) in enumerate(rows)], SCHEMA)
    result = url_filter.judge_pages(pages, rules, F.col("known"), **options).collect()
    return {r.page_id: r for r in result}


def test_urls_are_cut_into_host_and_path(spark):
    urls = ["HTTP://WWW.Ü.Example.ORG/Es/1?q#f", "http://a.org?x=/y", "http://a.org", "no-host/x", "", None, "x://y://z/p", "http://a.org:80/\n/b#c"]
    rows = judge(spark, [(u, None) for u in urls])
    assert [(rows[i].host, rows[i].path) for i in range(len(urls))] == [
        ("www.Ü.example.org", "/Es/1"), ("a.org", ""), ("a.org", ""), ("", ""), ("", ""), ("", ""), ("y:", "//z/p"), ("a.org:80", "/\n/b"),
    ]
    assert {r.verdict for r in rows.values()} == {"allow"}


def test_longest_rule_wins(spark):
    rules = [Rule("allow", "org"), Rule("block", "b.org", "/x"), Rule("allow", "a.b.org", "/x/y"), Rule("block", "b.org", "/")]
    urls = ["http://b.org/", "http://b.org/x", "http://a.b.org/x/yz", "http://ab.org/x", "http://org/", "http://b.org", "http://b.com/x"]
    rows = judge(spark, [(u, None) for u in urls], rules)
    assert [rows[i].rule for i in range(len(urls))] == ["b.org/", "b.org/x", "a.b.org/x/y", "org/", "org/", None, None]


def test_few_outcomes_are_shrunk_towards_the_domain(spark):
    rows = [(f"http://{h}.bad.com/{i}", 1) for h in "abcd" for i in range(25)]
    rows += [(f"http://{h}.good.com/{i}", 0) for h in "abcd" for i in range(25)]
    rows += [("http://new.bad.com/", None), ("http://new.good.com/", None), ("http://other.com/", None), ("http://e.good.com/", 1)]
    result = judge(spark, rows)
    new_bad, new_good, other, one_bad = (result[i] for i in range(200, 204))
    assert new_bad.verdict == "block"
    assert new_good.verdict == other.verdict == one_bad.verdict == "allow"
    assert new_good.share < one_bad.share < other.share < new_bad.share
    assert all(r.lower < r.share for r in (new_bad, new_good, other, one_bad))


def test_domains_and_suffixes(spark):
    hosts = ["a.b.co.uk", "co.uk", "b.com:80", "me@x.b.com", "10.0.0.1", "[::1]", "", "localhost"]
    table = url_filter.with_domains(spark.createDataFrame([(h,) for h in hosts], "host string"), ["co.uk"])
    assert {r.host: (r.domain, r.suffix) for r in table.collect()} == {
        "a.b.co.uk": ("b.co.uk", "co.uk"), "co.uk": ("co.uk", "uk"), "b.com:80": ("b.com", "com"), "me@x.b.com": ("b.com", "com"),
        "10.0.0.1": ("10.0.0.1", ""), "[::1]": ("[::1]", ""), "": ("", ""), "localhost": ("localhost", "localhost"),
    }


def test_repeated_rows_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/"), (1, "http://a.com/"), (None, None)], "page_id long, url string")
    assert url_filter.judge_pages(pages, [Rule("block", "com")]).where("rule = 'com/'").count() == 2
    assert url_filter.judge_pages(pages.limit(0), []).count() == 0
