"""Helpers for building small test corpora. All texts, languages and toxic terms are synthetic."""

import random
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.session import create_local_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}

SYLLABLES = {
    "aa": "ka lo mi ta nu re po ha wi se".split(),
    "bb": "sch ung ber ein keit zu pf äch ö ver".split(),
    "cc": "eau oi que ment è ier aux ç elle tion".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two words",
    "two  WORDS\n",
    "1234 ... !!!",
    "nul\0inside no\u00a0break wide\u3000space next\x85line sep\x1farator",
    "ÉCOLE école İstanbul ΟΔΟΣ straße 😀 漢字かな e\u0301",
    "x" * 70_000,
    "again and " * 30_000,
]


def generate_text(seed, num_words=60, lang="aa"):
    rng = random.Random(f"{seed} {lang}")
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_random_words(text, num_replacements, seed):
    """Return `text` with `num_replacements` randomly chosen words replaced by new tokens."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def table(spark, name, rows):
    """Build an input DataFrame from tuples, padding missing trailing columns with nulls."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return create_local_df(
        spark, [(*row, *[None] * (len(schema) - len(row))) for row in rows], schema
    )


def documents(spark, texts):
    return table(spark, "documents", list(enumerate(texts)))


def with_conflicting_columns(df, *column_names):
    """Add string columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns(
        dict.fromkeys((*column_names, "row", "count", "a.b"), F.lit("extra"))
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def write_tables(spark, folder, **tables):
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        arrow_table = table(spark, name, tables.get(name, [])).toArrow()
        pq.write_table(arrow_table, Path(folder) / f"{name}.parquet")
    return str(folder)


def stored(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def run_sql(folder, query) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()
