import math

import pytest

from reelmill.llm import queries
from reelmill.llm.__main__ import QUERIES, main
from tests.llm.support import run_sql, write_corpus
from tests.support import assert_same_rows, as_multiset

STATED_IN_SQL = {
    queries.texts_without_boilerplate: queries.TEXTS_WITHOUT_BOILERPLATE_SQL,
    queries.url_verdicts: queries.URL_VERDICTS_SQL,
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
    queries.top_inner_products: queries.TOP_INNER_PRODUCTS_SQL,
}


@pytest.fixture
def odd_dir(spark, tmp_path):
    pages = [(i, f"https://example.org/en/{i}", "é" * 500) for i in range(30)]
    pages += [
        (40, "x://com/de/", "x" * 999),
        (41, "", "x" * 999),
        (42, None, None),
        (43, "x://a.com/fr/", ""),
    ]
    pages += [pages[0], pages[29], (None, "x://org", "é" * 500)]
    documents = [{"doc_id": i % 7, "text": f"footer\n{i % 9}\n"} for i in range(30)]
    documents += [
        {},
        {"doc_id": 9, "text": "footer", "source": "other"},
        {"doc_id": 10, "text": "footer "},
    ]
    embeddings = [(i, [i % 3 / 7, -0.01]) for i in range(45)]
    embeddings += [
        (60, None),
        (80, [math.nan, 1.0]),
        (81, [None, 1.0]),
        (82, [-math.inf, 1.0]),
        (100, [0.0, 0.0]),
    ]
    return write_corpus(
        tmp_path, pages=pages, documents=documents, embeddings=embeddings
    )


@pytest.mark.parametrize("query", STATED_IN_SQL)
def test_matches_sql_on_sample_tables(spark, data_dir, query):
    assert_same_rows(
        query(spark, data_dir).toArrow(), run_sql(data_dir, STATED_IN_SQL[query])
    )


@pytest.mark.usefixtures("large_table_limits")
@pytest.mark.parametrize("query", STATED_IN_SQL)
def test_matches_sql_on_edge_cases_with_large_table_limits(spark, odd_dir, query):
    assert_same_rows(
        query(spark, odd_dir).toArrow(), run_sql(odd_dir, STATED_IN_SQL[query])
    )


@pytest.mark.parametrize("query", QUERIES.values())
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_cli_writes_query_result(spark, data_dir, tmp_path):
    main(["source_mix", data_dir, "--output", str(tmp_path / "mix")])
    assert as_multiset(spark.read.parquet(str(tmp_path / "mix"))) == as_multiset(
        queries.source_mix(spark, data_dir)
    )
