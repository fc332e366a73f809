"""Helpers for building small synthetic corpora."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import create_df
from tillworks.llm.tables import SCHEMAS

SYLLABLES = "ka ke ki lo lu ma me né ni ra ri so su ta tü ve".split()


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate text from synthetic words, with shorter words recurring more often."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_changes: int) -> str:
    """Return ``text`` with up to ``n_changes`` words replaced at random."""
    words = text.split(" ")
    for _ in range(n_changes):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def documents(
    spark: SparkSession, rows: list[tuple], extra_columns: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text``, followed by any extra columns."""
    return create_df(
        spark, "doc_id BIGINT, text STRING" + extra_columns, rows
    ).coalesce(3)


def write_corpus(spark: SparkSession, output_dir: Path, **tables: list[tuple]) -> str:
    """Write every corpus table as Parquet (empty by default) and return the output directory."""
    for name, schema in SCHEMAS.items():
        df = create_df(spark, schema, tables.get(name, []))
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
    return str(output_dir)
