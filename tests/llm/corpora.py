"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import random
import re
import zlib

import duckdb
import pyarrow.parquet as pq

from pushtide.llm.corpus import DOCUMENTS, LABELS
from tests.helpers import make_dataframe, to_arrow

DOCS_SCHEMA = "doc_id bigint, text string"

# Null and empty text, all whitespace types, whitespace lookalikes, and a single very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "no break space\x1cand\x85next\x00null",
    "ÉCOLE École école İß 日本語 🙂🙂 it's",
    "x" * 30_000,
    "<|endoftext|> #*$%&|<>",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def assign_fold(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % 5


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words of one to three syllables."""
    syllables = [consonant + vowel for consonant in "bfgklmnprvz" for vowel in "aeu"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def generate_sentences(rng: random.Random, count: int) -> str:
    return " ".join(
        " ".join(generate_words(rng, 9)).capitalize() + "." for _ in range(count)
    )


def make_docs(spark, texts: list[str | None]):
    return make_dataframe(spark, DOCS_SCHEMA, list(enumerate(texts)))


def index_by_id(df) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_rows_by_id(folder: str, name: str) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    }


def write_corpus(folder, texts: list[str | None], labels: list[tuple] = ()) -> str:
    rows = [(i, text, "xx", None, len(text or "")) for i, text in enumerate(texts)]
    pq.write_table(to_arrow(DOCUMENTS.schema, rows), DOCUMENTS.path_in(str(folder)))
    pq.write_table(to_arrow(LABELS.schema, labels), LABELS.path_in(str(folder)))
    return str(folder)


def run_sql(sql: str, folder: str):
    with duckdb.connect() as connection:
        connection.read_parquet(DOCUMENTS.path_in(folder)).to_view(DOCUMENTS.name)
        return connection.sql(sql).to_arrow_table()
