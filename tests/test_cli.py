import shutil

import pytest

from reelmill.cli import main
from reelmill.queries import all_queries
from reelmill.sinks.results import read_result
from reelmill.sources.tables import MOVIE_COLUMNS, table_path
from tests.support import csv_text

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def movie_file(tmp_path):
    path = tmp_path / "movies.csv"
    path.write_text(
        csv_text(
            [MOVIE_COLUMNS, (1, "Kite", "1999-01-02", "[{'id': 1, 'name': 'Spy'}]")]
        )
    )
    return str(path)


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_query_writes_result_and_fails_if_output_exists(spark, awkward_dir, tmp_path):
    command = ["query", "top_years", awkward_dir, "--output", str(tmp_path / "years")]
    main(command)
    assert spark.read.parquet(command[-1]).count() == 5
    with pytest.raises(Exception, match="already exists"):
        main(command)


def test_batch_job(spark, movie_file, tmp_path):
    main(["movie-load", movie_file, str(tmp_path / "output")])
    assert read_result(spark, str(tmp_path / "output"), "movie_genres").collect() == [
        (1, "Spy", 1)
    ]


def test_sql_over_inferred_types(movie_file, capsys):
    main(
        [
            "movie-sql",
            movie_file,
            "SELECT concat(original_title, '/', year) FROM movies_with_year WHERE id = 1",
        ]
    )
    assert "Kite/1999" in capsys.readouterr().out


def test_stream_processes_available_files(awkward_dir, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    shutil.copy(table_path(awkward_dir, "triplet_feed"), tmp_path / "inbox")
    command = [
        "stream",
        "totals-upsert",
        str(tmp_path / "inbox"),
        str(tmp_path / "output"),
    ]
    with pytest.raises(SystemExit, match="needs --start-from"):
        main(command)
    main([*command, "--start-from", table_path(awkward_dir, "triplets_a")])
    assert "ratio" in capsys.readouterr().out
