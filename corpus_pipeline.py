"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All but the last
return exactly the columns of ``documents``. Null text is treated as empty, rows with null or
duplicate ids are processed like any other document, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from hearthbook.llm.decontamination import drop_contaminated
from hearthbook.llm.jaccard import drop_near_duplicates
from hearthbook.llm.language import identify_language, learn_profiles
from hearthbook.llm.packing import pack_documents
from hearthbook.llm.parity import JaccardSimilarity
from hearthbook.llm.rows import deduplicate_columns
from hearthbook.llm.suffix_dedup import remove_repeated_bytes
from hearthbook.llm.tables import read_benchmark, read_documents
from hearthbook.llm.tokens import Vocabulary, vocabulary_path
from hearthbook.llm.workspace import workspace, write_table
from hearthbook.session import build_session, make_temp_path

# Below this score, a text shares almost no n-grams with the closest language profile.
MIN_LANGUAGE_SCORE = 0.25

# Lower bound on the size in bytes of fifty words of typical prose.
MIN_REPEAT_BYTES = 250


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match none of the corpus's labeled languages.

    If no documents are labeled, there are no profiles to match and only the letter check applies.
    """
    docs = _select_document_columns(docs)
    profiles = learn_profiles(docs)
    if not profiles.ngrams:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_language(docs, profiles)
    return _select_document_columns(
        scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE)
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% Jaccard on 5-word shingles)."""
    return drop_near_duplicates(
        _select_document_columns(docs), JaccardSimilarity(5, percent=80)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate passages and drop documents that become empty as a result."""
    deduped_df = remove_repeated_bytes(_select_document_columns(docs), MIN_REPEAT_BYTES)
    is_unchanged = col("n_removed") == 0
    remaining_df = deduped_df.filter(is_unchanged | (col("n_removed") < col("n_bytes")))
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return _select_document_columns(remaining_df.withColumn("n_chars", n_chars))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or near match of a benchmark passage in ``sf_dir``."""
    return drop_contaminated(
        _select_document_columns(docs), read_benchmark(spark, sf_dir)
    )


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write sequences of up to 2,048 tokens to ``output`` and return the packing manifest."""
    vocabulary = Vocabulary.load(spark, vocabulary_path("word_bpe_49k.json"), end_id=1)
    return pack_documents(
        docs, output or make_temp_path(spark, "packed"), vocabulary
    ).manifest()


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing manifest.

    Intermediate results are materialized in the shared directory between stages and deleted at
    the end. The ``sequences``, ``schedule`` and ``manifest`` tables are written to ``output``.
    """
    output = output or make_temp_path(spark, "corpus")
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with workspace(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return write_table(
            packing_stage(spark, docs, sf_dir, output), f"{output}/manifest"
        )


def main() -> None:
    """Run the pipeline from the command line and print the packed token count per context."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training sequences."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    manifest = run(build_session("corpus pipeline"), args.data, args.output)
    manifest.groupBy("context").agg(F.sum("length").alias("tokens")).orderBy(
        "context"
    ).show()


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return deduplicate_columns(docs).select(
        "doc_id", "text", "lang", "source", "n_chars"
    )


if __name__ == "__main__":
    main()
