"""Small test corpora. All text is synthetic."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame

from tideloom.llm.frames import arrow_schema

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "a\xa0b\x1cc\u2028d",
    "naïve 中文 😀 \0 end ",
    "\n\nline\r\nline\r\n \n \n",
]

_SYLLABLES = (
    "ba co di fu ge ha ki lo mu ne pa qua ri so tu ve wi an er in on st th ing".split()
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(n_words: int, seed: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def mutate_text(text: str, n_edits: int, seed: int) -> str:
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def table(spark, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    schema = arrow_schema(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table, schema_ddl).repartition(3)


def make_documents_df(spark, texts: list[str | None]) -> DataFrame:
    return table(spark, "doc_id long, text string", list(enumerate(texts)))


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()
