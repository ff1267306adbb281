"""Test URL rules and templates using synthetic hosts."""

from pyspark.sql.functions import col, lit

from tests.support import executed_plans, collect_sorted_rows
from weirstone.llm.production import URL_RULES
from weirstone.llm.url_filter import TemplateSettings, UrlRule, classify_urls
from weirstone.workspace import literal_frame


def run_url_filter(spark, rows, *args):
    urls = literal_frame(spark, rows, "url string, bad boolean")
    with_name_collisions = urls.withColumns(
        dict.fromkeys(["host", "shape", "template", "labels", "urls"], lit("mine"))
    )
    return classify_urls(with_name_collisions, col("bad"), *args)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "HTTP://WWW.Example.NET/en/a?x=/b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://É.example.com/de/\n://x": (
            "É.example.com",
            "/de/\n://x",
            "example.com/de/",
            "block",
        ),
        "://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [*URL_RULES, UrlRule("allow", "net", "/")]
    verdicts = run_url_filter(spark, [(url, None) for url in expected] * 2, rules)
    rows = collect_sorted_rows(verdicts, "url", "host", "path", "rule", "verdict")
    assert {row[0]: row[1:] for row in rows} == expected and len(rows) == 2 * len(
        expected
    )


def test_merges_similar_paths_and_blocks_bad_templates_without_python_udfs(spark):
    rows = [
        (f"http://a.test/{segment}/{n}.html", n % 10 == 0)
        for segment in ("news", "sport")
        for n in range(60)
    ]
    rows += [(f"http://a.test/tag/{'x' * n}", n > 1) for n in range(1, 41)] + [
        ("http://a.test/tag/new", None)
    ]
    rows += [(f"http://b.test/tag/{n}", False) for n in range(9)]
    rows += [(f"http://c.test/shop/{n}", True) for n in range(30)]
    rows += [(f"http://c.test/help/{n}", None) for n in range(9)]
    rows += [
        ("http://d.test/0a1b2c3d4e", True),
        ("http://e.test" + "/deep" * 5000, None),
    ]
    rows += [("http://f.test/0a1b2c3d4e", None)] * 5
    with executed_plans(spark) as plans:
        result = (
            run_url_filter(spark, rows, (), TemplateSettings(levels=2))
            .groupBy("host", "template", "verdict")
            .count()
        )
        assert collect_sorted_rows(result) == [
            ("a.test", "/(sport|...)/{n}.html", "allow", 120),
            ("a.test", "/tag/*", "block", 41),
            ("b.test", "/tag/{n}", "allow", 9),
            ("c.test", "/help/{n}", "allow", 9),
            ("c.test", "/shop/{n}", "block", 30),
            ("d.test", "/*", "allow", 1),
            ("e.test", "/*/*/*", "allow", 1),
            ("f.test", "/{id}", "allow", 5),
        ]
    assert plans and not any(
        marker in plan for plan in plans for marker in ("Python", "InArrow", "InPandas")
    )


def test_empty_input_returns_no_verdicts(spark):
    assert run_url_filter(spark, []).isEmpty()
