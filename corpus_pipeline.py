"""From raw documents to token ids, through the operators of ``censario.llm``.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder. All stages except
the last preserve the input columns, including extra columns of any name. Empty input produces
empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censario.llm.bpe.codec import BpeCodec, round_trip
from censario.llm.corpus import read_documents, read_table
from censario.llm.decontamination import find_contamination
from censario.llm.language import fit_language_model, identify_languages
from censario.llm.queries import ENCODING_VOCABULARY
from censario.llm.simhash import drop_near_duplicates
from censario.llm.substrings.removal import remove_repeated_passages
from censario.session import build_session
from censario.storage import exists, materialise


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text has no letters or matches none of the languages found in ``lang``.

    A document with a null or incorrect ``lang`` is kept if its text is in one of those languages.
    """
    classified_df = identify_languages(
        _pack_rows_as_struct(docs), fit_language_model(docs), text_column="doc.text"
    )
    return classified_df.filter(~F.col("rejected")).select("doc.*")


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group, and deduplicate identical rows."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and update ``n_chars``.

    Documents with nothing to remove pass through unchanged, even if their text is null. Documents
    whose entire text is removed are dropped.
    """
    metadata = F.struct("*").withField("text", F.lit("")).alias("doc")
    deduplicated_df = remove_repeated_passages(
        docs.select(metadata, "doc_id", "text"), whole_characters=True
    )
    is_unchanged = F.col("n_removed") == 0
    remaining_text = F.col("kept_bytes").cast("string")
    n_chars = F.when(is_unchanged, F.col("doc.n_chars")).otherwise(
        F.length(remaining_text)
    )
    doc = F.col("doc").withField(
        "text", F.when(is_unchanged, F.col("text")).otherwise(remaining_text)
    )
    retained_df = deduplicated_df.filter(is_unchanged | (remaining_text != ""))
    return retained_df.select(doc.withField("n_chars", n_chars).alias("doc")).select(
        "doc.*"
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null texts are kept."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(
        _pack_rows_as_struct(docs), benchmark_df, text_column="doc.text"
    )
    return flagged_df.filter(~F.col("contaminated")).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (empty for null text) and whether they decode back to its text."""
    encoded_df = round_trip(docs, BpeCodec.from_file(ENCODING_VOCABULARY))
    is_lossless = (
        F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    ).alias("lossless")
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return encoded_df.select("doc_id", "lang", "source", "ids", n_tokens, is_lossless)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materialising each result in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


def _pack_rows_as_struct(docs: DataFrame) -> DataFrame:
    """Pack each row into one struct column, so columns added by operators cannot overwrite its fields."""
    return docs.select(F.struct("*").alias("doc"))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    spark = build_session()
    if exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
