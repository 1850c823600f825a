import random
import re

from ebbwatch.llm.url_rules import apply_url_rules, rule_table
from tests.llm.corpora import create_documents, ascii_lower

PAGE_SCHEMA = "page_id long, url string"
EDGE_CASE_URLS = [
    None,
    "",
    "a.b/x",
    "://",
    "http://A.B",
    "http://a.b?q=/x",
    "x://a.b#/x",
    "x://É.b/x\ny",
    "x://a.b:80/x",
]


def reference_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host_and_path = re.split(r"[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = ascii_lower(host), slash + path
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_url_verdicts_match_brute_force(spark, no_broadcasts):
    rng = random.Random(9)

    def generate_host() -> str:
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randrange(1, 4))
        )

    def generate_path() -> str:
        return "".join(
            rng.choices(["/x", "/xy", "/", "/\U0001f600"], k=rng.randrange(4))
        )

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(120)
    ]
    urls = [
        *EDGE_CASE_URLS,
        *[f"https://{generate_host()}{generate_path()}?a#b" for _ in range(700)],
        *["http://a.b/x/x"] * 300,
    ]
    urls.append("http://" + "a." * 5000 + "b" + "/x" * 20_000)
    rules_df = create_documents(
        spark, rules, "verdict string, host string, path string"
    )
    actual = sorted(
        apply_url_rules(
            create_documents(spark, enumerate(urls), PAGE_SCHEMA), rules_df
        ).collect()
    )
    assert [row[1:] for row in actual] == [
        reference_verdict(url, rules) for url in urls
    ]


def test_handles_edge_case_rules_and_duplicate_pages(spark):
    rules = [
        ("allow", "A.com", "/"),
        ("block", "a.com", "/"),
        ("block", "b.com", None),
        (None, "com", "/"),
    ]
    rows = [
        (1, "http://a.com/"),
        (1, "http://a.com/"),
        (None, "http://w.b.com"),
        (2, "http://nota.com/"),
    ]
    result_df = apply_url_rules(
        create_documents(spark, rows, PAGE_SCHEMA),
        rule_table(spark, [*rules, ("block", None, "/")]),
    )
    assert sorted(result_df.collect(), key=lambda row: row.host) == [
        *[(1, "a.com", "/", "a.com/", "block")] * 2,
        (2, "nota.com", "/", None, "allow"),
        (None, "w.b.com", "", "b.com", "block"),
    ]


def test_handles_empty_rules_and_empty_pages(spark):
    pages = create_documents(spark, [(1, "http://a.com/")], PAGE_SCHEMA)
    assert apply_url_rules(pages, rule_table(spark, []), "block").collect() == [
        (1, "a.com", "/", None, "block")
    ]
    assert (
        apply_url_rules(
            pages.limit(0), rule_table(spark, [("block", "com", "/")])
        ).collect()
        == []
    )
