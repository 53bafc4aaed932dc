from __future__ import annotations

from contrail.llm.url_filter import held_out_accuracy, judge_urls


def test_hosts_paths_and_rules(spark):
    urls = {
        "https://A.example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/en/12": ("notexample.org", "/en/12", "org/", "allow"),
        "x://b.com/fr/?a=://c.org/": ("b.com", "/fr/", "com/fr/", "allow"),
        "http://b.com#/de/": ("b.com", "", None, None),
        "http://example.org": ("example.org", "", None, None),
        "no host": ("", "", None, None),
        "": ("", "", None, None),
        "http://b.com/de/\nx": ("b.com", "/de/\nx", "com/de/", "block"),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, 0) for i, u in enumerate(urls)], "page_id long, url string, rule int")
    found = judge_urls(pages)
    assert found.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    for row in found.collect():
        host, path, rule, verdict = urls[row.url]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict or (verdict is None and row.verdict in ("allow", "block"))


def test_trees_learn_what_blocked_urls_look_like(spark):
    """Made-up hosts: the rules label some, the others are held out."""
    rules = (("allow", "good.com/"), ("block", "bad.net/"))
    rows = []
    for i in range(400):
        rows.append((4 * i, f"http://news.good.com/story-{i % 7}", "allow"))
        rows.append((4 * i + 1, f"http://x{i * 7919}.bad.net/{i}{i}{i}/{i}?a={i}&b={i}&c={i}", "block"))
        rows.append((4 * i + 2, f"http://news.fine.com/story-{i % 7}", "allow"))
        rows.append((4 * i + 3, f"http://y{i * 6007}.evil.net/{i}{i}{i}/{i}?a={i}&b={i}&d={i}", "block"))
    pages = spark.createDataFrame(rows, "page_id long, url string, expected string")
    held_out = judge_urls(pages, rules).where("rule IS NULL")
    assert held_out.where("verdict = expected").count() >= 0.95 * held_out.count() == 760


def test_a_url_of_most_pages_leaves_room_to_learn(spark):
    """Made-up hosts: one blocked page is there 20,000 times, and 100 URLs are drawn."""
    rules = (("allow", "good.com/"), ("block", "bad.net/"))
    urls = [f"http://news.good.com/story-{i}" for i in range(400)]
    urls += [f"http://x{i * 7919}.bad.net/{i}{i}{i}/{i}?a={i}&b={i}&c={i}" for i in range(400)]
    urls += ["http://news.fine.com/story-5", "http://y6007.evil.net/777/7?a=7&b=7&c=7"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    pages = pages.union(spark.range(20_000).selectExpr("'http://x1.bad.net/1' AS url"))
    verdicts = {r.url: r.verdict for r in judge_urls(pages, rules, training_urls=100).where("rule IS NULL").collect()}
    assert verdicts == {urls[-2]: "allow", urls[-1]: "block"}


def test_trees_judge_held_out_urls_better_than_one_verdict_for_all(spark, data_dir):
    (found,) = held_out_accuracy(spark.read.parquet(f"{data_dir}/sf0.1/pages.parquet")).collect()
    assert found.n_urls > 100 and found.accuracy > found.commoner + 0.1


def test_held_out_urls_of_one_label_or_none(spark):
    pages = spark.createDataFrame([(f"http://b.org/{i}",) for i in range(40)] + [(None,)], "url string")
    (found,) = held_out_accuracy(pages).collect()
    assert found.n_urls > 0 and found.accuracy == found.commoner == 1.0
    assert held_out_accuracy(pages.limit(0)).collect() == [(0, None, None)]


def test_nothing_to_learn_from(spark):
    pages = spark.createDataFrame([(1, "http://a.net/"), (2, None)], "page_id long, url string")
    assert {row.verdict for row in judge_urls(pages).collect()} == {"allow"}
    assert judge_urls(pages.limit(0)).count() == 0
