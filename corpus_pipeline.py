"""Convert raw documents to token ids in five stages.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
but the last are filters that return a subset of the input rows with the schema unchanged. Null ids,
duplicate rows and extra columns get no special handling, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import bpe
from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.importance import resample_for_quality
from skyledger.llm.jobs import read_table
from skyledger.llm.language import fit_languages, filter_by_language
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.rows import anti_join_on_row_key
from skyledger.session import build_session, materialize, scratch_tables


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in any mix of the languages in `lang`; drop null texts."""
    return filter_by_language(docs, fit_languages(docs))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by similarity to good examples, at the positive rate in `labels`."""
    resampled = resample_for_quality(docs, read_table(spark, sf_dir, "labels"))
    return anti_join_on_row_key(docs, resampled.where("not kept"))


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the smallest id per group."""
    return drop_near_duplicates(docs)


def free_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids, with checksums of the ids and the decoded text."""
    codec = bpe.BpeCodec(bpe.tokenizer_path())
    return bpe.encode_with_checksums(docs.select("doc_id", "text"), codec).drop("text")


STAGES = [
    ("language_id", known_languages),
    ("quality_classifier", good_quality),
    ("near_dedup", one_per_group),
    ("decontamination", free_of_benchmark),
    ("bpe_encoding", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing intermediate results to Parquet."""
    *initial_stages, (_, last_filter), (_, encode) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as store:
        for _, stage in initial_stages:
            docs = store(stage(spark, docs, sf_dir))
        docs = materialize(last_filter(spark, docs, sf_dir))
    return encode(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "inputs", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.inputs).write.parquet(options.output)
