import random
import re

import pytest

from reelmill.llm.url_rules import (
    ALLOW,
    BLOCK,
    evaluate_url_rules,
    filter_allowed_pages,
    create_rule_table,
)
from tests.llm.support import table, with_conflicting_columns
from tests.support import as_multiset, physical_plan

URL_SCHEMA = "page_id long, url string"
RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "Example.org", "/en/1"),
    (BLOCK, "ads.net", None),
    (BLOCK, None, "/"),
]


def test_returns_expected_hosts_paths_and_verdicts(spark):
    cases = {
        "https://WWW.Example.ORG/en/12?x=/y#z": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "https://example.org/EN/1": ("example.org", "/EN/1", "org/", ALLOW),
        "https://badexample.org/en/1": ("badexample.org", "/en/1", "org/", ALLOW),
        "https://example.org?/en/1": ("example.org", "", None, ALLOW),
        "https://example.org:80/en/1": ("example.org:80", "/en/1", None, ALLOW),
        "https://É.ads.net": ("É.ads.net", "", "ads.net", BLOCK),
        "see a://b/c://ads.net/\n": ("b", "/c://ads.net/\n", None, ALLOW),
        "ads.net/x": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = with_conflicting_columns(table(spark, URL_SCHEMA, enumerate(cases)))
    rules = create_rule_table(spark, RULES)
    assert as_multiset(evaluate_url_rules(pages, rules)) == as_multiset(
        (page_id, *case) for page_id, case in enumerate(cases.values())
    )
    allowed_pages = filter_allowed_pages(pages, rules)
    assert as_multiset(allowed_pages) == as_multiset(
        row for row in pages.collect() if cases[row.url][-1] == ALLOW
    )


@pytest.mark.usefixtures("either_limits")
def test_rule_evaluation_matches_brute_force(spark):
    rng = random.Random(1)

    def generate_host_and_path():
        labels = rng.choices(["a", "b", "ab", "a-"], k=rng.randint(1, 4))
        return ".".join(labels), "/" + "".join(
            rng.choices("x/é😀", k=rng.randint(0, 4))
        )

    rules = [
        (rng.choice([ALLOW, BLOCK]), *generate_host_and_path()) for _ in range(250)
    ]
    page_rows = [
        (rng.choice([None, *range(400)]), *generate_host_and_path()) for _ in range(600)
    ] + [(7, "a.b", "/x")] * 300
    expected = []
    for page_id, host, path in page_rows:
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        *_, verdict, rule = max(matching_rules, default=(BLOCK, None))
        expected.append((page_id, host, path, rule, verdict))

    pages = table(
        spark,
        URL_SCHEMA,
        [(page_id, f"http://{host}{path}") for page_id, host, path in page_rows],
    )
    rules = table(spark, "verdict string, host string, path string", rules)
    assert as_multiset(evaluate_url_rules(pages, rules, default=BLOCK)) == as_multiset(
        expected
    )


def test_empty_rules_use_default_verdict_without_joins_or_python_udfs(spark, capsys):
    verdicts = evaluate_url_rules(
        table(spark, URL_SCHEMA, [(1, "http://a/" + "b" * 1_000_000)]),
        create_rule_table(spark, []),
    )
    assert [(row.rule, row.verdict) for row in verdicts.collect()] == [(None, ALLOW)]
    assert not re.search("Join|Cartesian|Python|Arrow", physical_plan(verdicts, capsys))
