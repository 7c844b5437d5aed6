import math
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.importance import (
    ImportanceModel,
    fit_importance,
    resample,
    resample_for_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def test_weights_match_ngram_log_likelihood_ratio(spark):
    target = ["a b c", "a b"]
    raw = ["a b c", "a b", "c d !", "d ! a"]

    def extract_ngrams(text):
        return [*text.split(), *zip(text.split(), text.split()[1:])]

    target_counts, raw_counts = (
        Counter(chain(*map(extract_ngrams, texts))) for texts in (target, raw)
    )
    n_buckets, smoothing = 2**16, 1e-4

    def log_ratio(ngram):
        p_raw = (raw_counts[ngram] + 1) / (raw_counts.total() + n_buckets)
        prior_weight = smoothing * n_buckets
        return math.log(
            (target_counts[ngram] + prior_weight * p_raw)
            / (target_counts.total() + prior_weight)
            / p_raw
        )

    model = fit_importance(
        documents(spark, raw), documents(spark, target), 16, smoothing
    )
    (weights,) = model(pa.array(raw))
    assert weights == pytest.approx(
        [sum(map(log_ratio, extract_ngrams(text))) for text in raw]
    )


def test_held_out_weight_matches_leave_one_out_model(spark):
    texts = [generate_text(seed) for seed in range(6)]
    raw_df = documents(spark, texts)
    full_model, leave_one_out_model = (
        fit_importance(raw_df, documents(spark, texts[start:3])) for start in (0, 1)
    )
    eval_texts = pa.array([texts[0], ""])
    assert full_model.held_out(eval_texts)[0] == pytest.approx(
        leave_one_out_model(eval_texts)[0]
    )


def test_samples_exactly_k_rows_in_proportion_to_weight(spark):
    # Every n-gram doubles the weight, so the longer text is four times as likely to be sampled.
    model = ImportanceModel(np.full(16, math.log(2)))
    resampled = resample(
        documents(spark, ["a", "a b"] * 10_000), model, k=1000
    ).toPandas()
    assert set(resampled[resampled.kept].doc_id) == set(
        resampled.nlargest(1000, "gumbel_key").doc_id
    )
    assert (resampled[resampled.kept].doc_id % 2).mean() == pytest.approx(0.8, abs=0.04)


@pytest.mark.parametrize("k, kept", [(0, 0), (3, 4), (99, 2 * len(EDGE_CASE_TEXTS))])
def test_duplicate_rows_are_kept_or_rejected_together(spark, k, kept):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "log_weight", "kept", "value"
    )
    resampled = resample(docs.union(docs), ImportanceModel(np.zeros(16)), k).toPandas()
    assert (len(resampled), resampled.kept.sum()) == (2 * len(EDGE_CASE_TEXTS), kept)
    assert not resampled.log_weight.any()


def test_quality_resampling_generalizes_to_unlabelled_documents(spark):
    def make_text(doc_id):
        words = generate_text(doc_id, 150).split()
        low_quality_texts = {
            0: " $$$ ".join(words),
            1: " ".join(word for word in words[:15] for _ in range(10)),
        }
        return low_quality_texts.get(doc_id % 10, " ".join(words))

    labels = table(
        spark, "labels", [(doc_id, int(doc_id % 10 > 1)) for doc_id in range(300)]
    )
    resampled = collect_by_id(
        resample_for_quality(
            documents(spark, map(make_text, range(500))), labels, margin=0
        )
    )
    assert all(row.kept == (doc_id % 10 > 1) for doc_id, row in resampled.items())


def prose_or_junk(number):
    # Every fifth text is a synthetic low-quality example.
    return generate_text(number, 150).replace(" ", " " if number % 5 else " $$$ ")


@pytest.mark.parametrize("copied, is_good", [(499, True), (495, False)])
def test_unlabelled_duplicates_do_not_affect_selection_of_other_texts(
    spark, copied, is_good
):
    docs = documents(spark, map(prose_or_junk, [*range(500), *[copied] * 2000]))
    labels = table(
        spark, "labels", [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(300)]
    )
    selected_ids = set(collect_by_id(resample_for_quality(docs, labels).where("kept")))
    baseline_ids = set(
        collect_by_id(
            resample_for_quality(docs.where("doc_id < 500"), labels).where("kept")
        )
    )
    assert {doc_id for doc_id in range(500) if doc_id % 5} <= baseline_ids
    assert len(selected_ids) == pytest.approx(400 + 2000 * is_good, abs=5)
    assert selected_ids == baseline_ids | set(range(500, 2500) if is_good else ())


def test_keeps_high_quality_texts_when_negative_labels_are_overrepresented(spark):
    labelled_ids = [doc_id for doc_id in range(400) if doc_id < 100 or doc_id % 5 == 0]
    labels = table(
        spark, "labels", [(doc_id, int(doc_id % 5 > 0)) for doc_id in labelled_ids]
    )
    resampled = resample_for_quality(
        documents(spark, map(prose_or_junk, range(500))), labels
    )
    counts_by_quality = Counter(
        doc_id % 5 > 0 for doc_id in collect_by_id(resampled.where("kept"))
    )
    assert counts_by_quality[True] == 400 and counts_by_quality[False] <= 2


def test_keeps_all_rows_when_labels_are_empty(spark):
    resampled = resample_for_quality(
        documents(spark, EDGE_CASE_TEXTS), table(spark, "labels", [])
    )
    assert [row.kept for row in resampled.collect()] == [True] * len(EDGE_CASE_TEXTS)
