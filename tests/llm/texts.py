"""Small text corpora for the tests. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "1234 %% 5",
    "Two words",
    "tab\tand\x0bvertical\x1cfile\x85next\xa0no-break\u2003em  two   blanks \n",
    "ÀÉÎ İstanbul STRASSE straße ǅ e\u0301 日本語のテキスト 🙂🙂 \x00 nul",
    "it's they're we've I'm you'll he'd 'tis ''s 'S x'",
    "line\nline\n\n\n \nline\r\nline\r\n \n",
    "same same same same same same",
]

SYLLABLES = {
    "aa": "ka ki ku mo na ni ra ro shi ta to yu".split(),
    "bb": "ber chen die ein ge hei lich sch un ver zu ß".split(),
    "cc": "a ción de do el es la lle ño que ro ue".split(),
    "dd": "bwl cy dd ffy gw ll mwy rh wy yd yn yr".split(),
}


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def make_documents_df(spark: SparkSession, texts, ids=None, **columns) -> DataFrame:
    """Build a documents DataFrame with at most 3 partitions. IDs start at 0 unless provided."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **columns})
    return spark.createDataFrame(table).coalesce(3)


def add_placeholder_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in names})


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
