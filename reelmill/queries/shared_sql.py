"""DuckDB common table expressions (CTEs) and helpers shared by the reference SQL queries."""

from reelmill.sources.tables import MOVIE_COLUMNS, TITLE_COLUMNS


def distinct_names_sql(column: str) -> str:
    """Build a SQL expression that splits a delimited column into distinct, non-empty items."""
    return f"list_distinct(list_filter(string_split({column}, ', '), lambda item: item <> ''))"


def title_key_sql(column: str) -> str:
    """Build a SQL expression that normalizes a title's case, whitespace and Unicode form."""
    return rf"trim(regexp_replace(lower(nfc_normalize({column})), '[ \t\n\v\f\r]+', ' ', 'g'), ' ')"


def csv_records_sql(table: str) -> str:
    """Build a query that parses each CSV record in an archive table into ``fields``. The header is record 1."""
    return rf"""
        SELECT file_id, received_at, record_no,
               list_transform(
                   regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1),
                   lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
               ) AS fields
        FROM (SELECT file_id, received_at, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
              FROM (SELECT *, regexp_extract_all(csv_text, '(?:[^"\r\n]|"[^"]*")+') AS records FROM {table}))"""


def _named_records_sql(table: str, columns: tuple[str, ...]) -> str:
    fields = ", ".join(
        f"fields[{index}] AS {name}" for index, name in enumerate(columns, 1)
    )
    return f"""
        SELECT file_id, received_at, record_no, len(fields) = {len(columns)} AS well_formed, {fields}
        FROM ({csv_records_sql(table)}) WHERE record_no > 1"""


TITLE_RECORDS = _named_records_sql("title_files", TITLE_COLUMNS)
MOVIE_RECORDS = _named_records_sql("movie_files", MOVIE_COLUMNS)

# Defines the ``catalog`` and ``shows`` CTEs over ``titles``.
CATALOG = f"""
catalog AS (
    SELECT * REPLACE (
               CASE WHEN regexp_full_match(date_added, ' *[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}} *')
                    THEN try_strptime(trim(date_added), '%B %d, %Y')::DATE END AS date_added,
               string_split(listed_in, ', ') AS listed_in),
           date_added AS date_text,
           if(contains(duration, 'min'), try_cast(regexp_extract(duration, '[0-9]+') AS INT), NULL) AS duration_min,
           if(contains(duration, 'Season'), try_cast(regexp_extract(duration, '[0-9]+') AS INT), NULL)
               AS duration_season,
           if(regexp_full_match(release_year, '[0-9]{{4}}'), try_cast(release_year AS INT), NULL) AS exact_year,
           string_split(cast_list, ', ') AS cast_items,
           {distinct_names_sql("cast_list")} AS actors,
           {distinct_names_sql("country")} AS countries,
           {distinct_names_sql("listed_in")} AS categories
    FROM titles
), shows AS (SELECT * FROM catalog WHERE type IN ('Movie', 'TV Show'))"""

# Defines the ``parsed`` CTE over ``movies``. DuckDB requires strict JSON, so single-quoted strings are requoted first.
PARSED_MOVIES = """
parsed AS (
    SELECT * EXCLUDE (strict),
           regexp_extract(release_date, '^[0-9]{4}') AS year,
           try_cast(regexp_extract(release_date, '^([0-9]{3})[0-9]', 1) AS INT) * 10 AS decade,
           CASE WHEN json_valid(strict) THEN
               from_json(if(ltrim(strict) LIKE '{%', '[' || strict || ']', strict), '[{"id": "INT", "name": "TEXT"}]')
           END AS entries,
           list_transform(entries, lambda entry: entry.name) AS names
    FROM (SELECT *, array_to_string(list_transform(
                        regexp_extract_all(genres, '(?s)"[^"]*"|''[^'']*''|.'),
                        lambda token: if(token LIKE '''%''', to_json(token[2:-2])::TEXT, token)), '') AS strict
          FROM movies)
)"""
