import pytest

from reelmill.llm.boilerplate import remove_boilerplate
from reelmill.llm.columns import url_host
from tests.llm.support import table, with_conflicting_columns
from tests.support import as_multiset

PAGE_SCHEMA = "host string, text string"


def run_boilerplate_removal(spark, rows, **thresholds):
    return as_multiset(
        remove_boilerplate(table(spark, PAGE_SCHEMA, rows), "host", **thresholds)
    )


@pytest.mark.usefixtures("either_limits")
def test_removes_only_lines_above_max_page_ratio(spark):
    rows = [
        ("small", "menu\nfirst\n\n menu\r", "first\n", 2),
        ("small", "second\n\nmenu", "second\n", 1),
        ("small", "echo\necho\necho", "echo\necho\necho", 0),
        ("half", "menu\none", "menu\none", 0),
        ("half", "menu\ntwo", "menu\ntwo", 0),
        ("half", None, None, 0),
        ("half", "", "", 0),
        ("lonely", "menu", "menu", 0),
        (None, "copy", "", 1),
        (None, "copy", "", 1),
    ]
    result = run_boilerplate_removal(
        spark, [row[:2] for row in rows], max_ratio=0.5, min_pages=2
    )
    assert result == as_multiset(
        (host, text, lines_removed) for host, _, text, lines_removed in rows
    )


def test_handles_pages_with_many_lines(spark):
    boilerplate = "\n".join(f"line {i}" for i in range(60_000))
    rows = [("a", f"{boilerplate}\nown {i}") for i in range(5)]
    assert run_boilerplate_removal(spark, rows) == as_multiset(
        ("a", f"own {i}", 60_000) for i in range(5)
    )


def test_groups_by_url_host_and_preserves_other_columns(spark):
    rows = [
        (
            page_id,
            f"http://{'Shop' if page_id else 'blog'}.test/{page_id}",
            f"<nav>\n{page_id}",
        )
        for page_id in range(6)
    ]
    pages = with_conflicting_columns(table(spark, "pages", rows))
    result = remove_boilerplate(pages, url_host("url"), "html")
    assert result.columns == [*pages.columns, "lines_removed"]
    assert as_multiset(result.drop("html", "lines_removed")) == as_multiset(
        pages.drop("html")
    )
    assert sorted(row.html for row in result.collect()) == [
        "1",
        "2",
        "3",
        "4",
        "5",
        "<nav>\n0",
    ]
