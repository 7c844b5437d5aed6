import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.llm.decision_list import DecisionList, learn_decision_list
from skyledger.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import from_pandas


def compute_expected_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = text.split("\n")
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(
            bool(re.search(r"[^ \t-\r]", line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "A ", "é| ", "<\n", "\n", " \r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    distinct_words = " ".join(map(str, range(40)))
    texts += [
        *EDGE_CASE_TEXTS * 2,
        *(f"a b c d e {x} a b c d e" for x in (distinct_words, distinct_words[2:])),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "n_words", "kept", "rule", "letter_share"
    )
    result_df = apply_quality_rules(docs, DecisionList(()))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    for row in result_df.collect():
        assert tuple(row[name] for name in metric_columns) == compute_expected_metrics(
            row.text or ""
        )
        assert (row.kept, row.rule) == (not row.base_failed, None)


def test_recovers_true_rules_from_noisy_labels_and_applies_them_in_spark(spark):
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((6000, 4)), columns=["a", "b", "c", "noise"])
    true_labels = ((features.a > 0.7) & (features.b <= 0.4)) | (features.c > 0.9)
    model = learn_decision_list(
        features[:4000], true_labels[:4000] ^ (rng.random(4000) < 0.02)
    )
    assert sum(len(rule.conditions) for rule in model.rules) <= 8

    test_df = from_pandas(spark, features[4000:])
    sql_first_match = F.coalesce(
        *(F.when(F.expr(str(rule)), str(rule)) for rule in model.rules)
    )
    matches = test_df.select(
        model.first_match().alias("rule"), sql_first_match.alias("sql")
    ).toPandas()
    assert matches.rule.equals(matches.sql)
    assert (matches.rule.notna().to_numpy() == true_labels[4000:]).mean() > 0.98


@pytest.mark.parametrize("positive", [[], [True] * 9, [False] * 9, [True, False] * 9])
def test_learns_no_rules_from_constant_features(positive):
    assert (
        learn_decision_list(pd.DataFrame({"a": [1.0] * len(positive)}), positive).rules
        == ()
    )


def test_rules_from_bounded_sample_generalize_to_unlabelled_documents(spark):
    def make_low_quality_text(doc_id):
        return {
            0: generate_text(doc_id).upper(),
            1: generate_text(doc_id).replace(" ", " | "),
        }.get(doc_id % 8)

    docs = documents(
        spark,
        [
            make_low_quality_text(doc_id) or generate_text(doc_id)
            for doc_id in range(400)
        ],
    )
    labels = table(
        spark, "labels", [(doc_id, int(doc_id % 8 > 1)) for doc_id in range(200)]
    )
    predictions = collect_by_id(
        apply_quality_rules(docs, learn_quality_rules(docs, labels, max_examples=120))
    )
    assert all(row.kept == (doc_id % 8 > 1) for doc_id, row in predictions.items())
