"""Small tables and synthetic text for testing the corpus operators."""

import random
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = "row key node label site lines kept bucket count rate draw score stack lane step id vector".split()


def arrow_table(schema, rows):
    """Build an Arrow table. ``schema`` is a DDL string or a table name. Rows are tuples, or dicts that omit null columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows))


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in INTERNAL_COLUMN_NAMES if name not in df.columns}
    )


def write_corpus(folder, **rows_by_table):
    """Write all corpus tables, empty where no rows are given, and return the folder."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


class TextGenerator(random.Random):
    """Generate random words, texts and word-level edits."""

    def word(self):
        return "".join(self.choices(string.ascii_lowercase, k=self.randint(4, 9)))

    def words(self, count):
        return [
            self.choice(["the", "of", "and"]) if self.random() < 0.3 else self.word()
            for _ in range(count)
        ]

    def prose(self, num_sentences):
        return " ".join(
            " ".join(self.words(self.randint(4, 14))).capitalize() + "."
            for _ in range(num_sentences)
        )

    def junk(self):
        words = self.words(self.randint(30, 120))
        variants = (
            [f"{word.upper()}!!" for word in words],
            [f"{word} |" for word in words],
            words[:1] * len(words),
        )
        return " ".join(self.choice(variants))

    def edited(self, words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            index = self.randrange(len(words))
            words[index : index + 1] = self.choice(
                [[], [self.word()], [words[index], self.word()]]
            )
        return words
