"""Predefined corpus jobs over the `documents`, `labels`, `pages` and `benchmark` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    bpe,
    lm_scoring,
    quality_rules,
    toxicity,
    unigram,
    url_filter,
    warc,
)
from skyledger.llm.batches import annotate_all
from skyledger.llm.decontamination import flag_contaminated
from skyledger.llm.importance import resample_for_quality
from skyledger.llm.language import fit_languages, identify_languages
from skyledger.llm.minhash import MinHash
from skyledger.llm.near_duplicates import find_near_duplicate_groups
from skyledger.llm.rows import in_fold
from skyledger.session import materialize, create_scratch_folder

URL_RULES = (
    url_filter.Rule(url_filter.ALLOW, "org"),
    url_filter.Rule(url_filter.BLOCK, "example.org", "/es/"),
    url_filter.Rule(url_filter.BLOCK, "example.org", "/en/1"),
    url_filter.Rule(url_filter.ALLOW, "com", "/fr/"),
    url_filter.Rule(url_filter.BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates transitively, at 85% similarity of their three-word shingles."""
    minhash = MinHash(shingle_words=3, threshold=0.85, band_rows=8)
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), minhash
    ).drop("text_hash")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read them back and index them."""
    archive_dir = f"{create_scratch_folder(spark)}/archives"
    warc.write_archives(read_table(spark, folder, "pages"), archive_dir)
    return warc.build_page_index(warc.read_archives(spark, archive_dir))


def quality_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Sample the estimated good fraction of documents, weighted by similarity to good examples."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return resample_for_quality(docs, labels).drop("text_hash")


def language_mixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's languages, holding out 20% of documents to measure accuracy."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", in_fold(0, 5))
    predictions = identify_languages(docs, fit_languages(docs.where("not held_out")))
    languages_json = F.to_json("languages").alias("languages")
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", languages_json
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document against fixed thresholds and rules learned from the quality labels."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    rules = quality_rules.learn_quality_rules(docs, labels)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = quality_rules.apply_quality_rules(docs, rules)
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def token_checksums(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    codec = bpe.BpeCodec(tokenizer or bpe.tokenizer_path())
    encoded = bpe.encode_with_checksums(read_table(spark, folder, "documents"), codec)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the match similarity."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    flagged = flag_contaminated(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "n_items", "similarity")


def text_likelihoods(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Score each document with attention and unigram models, holding out 10% from training."""
    docs = read_table(spark, folder, "documents")
    row_id = F.monotonically_increasing_id().alias("row")
    held_out = in_fold(0, 10)
    baseline = unigram.UnigramModel(unigram.count_words(docs.where(~held_out)))
    codec = bpe.BpeCodec(tokenizer or bpe.tokenizer_path())
    texts = docs.select(row_id, "doc_id", held_out.alias("held_out"), "text")
    encoded = annotate_all(
        texts, baseline.matcher, lm_scoring.make_subword_annotator(codec)
    ).drop("text")
    encoded = materialize(encoded, compression="none")
    model = lm_scoring.train_attention(encoded.where("not held_out"), codec.size)

    baseline_cols = ("n_tokens", "n_known", "train_tokens", "base_score")
    scored = lm_scoring.score_with_attention(encoded, model).join(
        baseline.scores(encoded, "row"), "row"
    )
    return scored.select(
        "doc_id", "held_out", *baseline_cols, "score", "n_subwords", "perplexity"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to host reputation.

    Labels are joined on `doc_id` = `page_id`. A page is bad if it is labelled low quality or toxic.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labels = (
        read_table(spark, folder, "labels")
        .where("quality is not null or toxic is not null")
        .groupBy(F.col("doc_id").alias("page_id"))
        .agg(F.expr("bool_or(quality <=> 0 or toxic <=> 1)").alias("bad"))
    )
    reputation = url_filter.compute_host_reputation(
        pages.join(labels, "page_id", "left")
    )
    verdicts = url_filter.filter_urls(pages, reputation, URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_floor"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the documents from training."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", in_fold(1, 3))
    model = toxicity.fit_toxicity(
        docs.where("not held_out"), read_table(spark, folder, "labels")
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", "predicted"
    )
