"""Synthetic text for the corpus tests, and edge-case rows that every operator must handle."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tests.support import make_arrow_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXTS_SCHEMA = "doc_id long, text string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id long, text string"
PAGES_SCHEMA = "page_id long, url string, html string"
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": LABELS_SCHEMA,
    "benchmark": BENCHMARK_SCHEMA,
    "pages": PAGES_SCHEMA,
}

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ri mo su te na hi ko ya mi ra to".split(),
    "br": "brü sch ung keit ach ein pf tz ber lich ge st".split(),
    "eu": "eau ré oi que ier ç ment elle an vi è le".split(),
}


def generate_text(
    seed: int, n_words: int, language: str = "ka", line_words: int = 25
) -> str:
    """Generate lines of random synthetic words with little repetition."""
    rng = random.Random(f"{language}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    lines = (
        " ".join(words[start : start + line_words])
        for start in range(0, n_words, line_words)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


LONG_TEXT = generate_text(-1, 150_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "?!",
    "😀 é\u00a0ß İ\x00 中文 ▁ \x0b",
    "a" * 70_000,
    "a " * 3000,
    "\n" * 3000,
]


def write_tables(folder: Path, **tables: list) -> str:
    """Write the four corpus tables as Parquet and return the folder path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(folder: str, sql: str):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection.sql(sql).to_arrow_table()
