"""Quality filtering with interpretable rules over text statistics, learned from labelled data."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import annotate
from skyledger.llm.decision_list import DecisionList, learn_decision_list
from skyledger.llm.ragged import Ragged, concat_ranges
from skyledger.llm.rows import sample_labelled_docs, uniform, get_valid_labels
from skyledger.llm.words import CHARACTERS, LETTERS, SPACES, mix64, shingles, tokenize

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

# Features available to rules in addition to `n_words`, as (numerator, denominator) columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "stutter_share": ("n_stutters", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}

_COUNTS_SCHEMA = (
    "n_words long, word_chars long, n_stutters long, n_repeat_words long, "
    "n_symbols long, n_letters long, n_capitals long, n_lines long, n_dup_lines long"
)
_CHARACTER_CLASS_MASKS = (
    np.isin(CHARACTERS, list(SYMBOLS)),
    LETTERS,
    np.strings.isupper(CHARACTERS),
)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add count and `RATIOS` columns computed on the full text. All are 0 for null or empty text.

    Words are delimited by ASCII whitespace. `word_chars` counts their code points, `n_symbols`
    counts `SYMBOLS`, `n_dup_lines` counts non-blank lines that duplicate an earlier line,
    `n_stutters` counts words that repeat the previous word, and `n_repeat_words` counts words in
    any five-word window that occurs more than once in the text.
    """
    ratios = {
        name: F.zeroifnull(F.try_divide(numerator, denominator))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return annotate(docs, _compute_text_counts, _COUNTS_SCHEMA).withColumns(ratios)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 200_000
) -> DecisionList:
    """Learn rules that predict `quality` 0 from at most `max_examples` labelled documents.

    Returns an empty decision list unless the examples include both classes.
    """
    sample = sample_labelled_docs(
        docs, get_valid_labels(docs, labels, "quality"), max_examples
    )
    feature_cols = [*RATIOS, "n_words"]
    examples = with_statistics(sample).select(
        uniform("doc_id").alias("draw"), "label", *feature_cols
    )
    examples = examples.toArrow().sort_by("draw").to_pandas()
    return learn_decision_list(examples[feature_cols], ~examples["label"])


def apply_quality_rules(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add the text statistics, `base_failed`, `rule` (the first rejecting rule) and `kept`.

    `base_failed` flags texts that are too short or too repetitive regardless of the learned rules,
    including null and empty texts. `kept` is true if `base_failed` is false and no rule matches.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    annotated = with_statistics(docs).withColumns(
        {
            "base_failed": (F.col("n_words") < min_words) | is_repetitive,
            "rule": rules.first_match(),
        }
    )
    return annotated.withColumn("kept", ~F.col("base_failed") & F.isnull("rule"))


def _compute_text_counts(batch: pa.Array) -> tuple:
    texts = batch.to_pylist()
    words = tokenize(texts)
    hashes = words.hashes()
    code_points = Ragged(words.points.values, words.points.bounds[words.bounds])
    return (
        hashes.sizes,
        code_points.sizes,
        hashes.totals(hashes.repeats_previous()),
        _count_words_in_repeated_windows(hashes),
        *(
            code_points.totals(mask.take(code_points.values))
            for mask in _CHARACTER_CLASS_MASKS
        ),
        *zip(*map(_count_lines_and_duplicates, texts)),
    )


def _count_words_in_repeated_windows(words: Ragged) -> np.ndarray:
    windows = shingles(words, REPEAT_WINDOW)
    salted_hashes = windows.values + mix64(windows.owners.view(np.uint64))
    starts = concat_ranges(words.bounds[:-1], windows.sizes)[
        pd.Index(salted_hashes).duplicated(keep=False)
    ]
    is_covered = np.zeros(len(words.values), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return words.totals(is_covered)


def _count_lines_and_duplicates(text: str) -> tuple[int, int]:
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines), len(lines) - len(set(lines))
