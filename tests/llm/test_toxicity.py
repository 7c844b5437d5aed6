"""Tests for the toxicity classifier. All sentences, including the toxic ones, are synthetic."""

import random

import pytest

from skyledger.llm.toxicity import (
    TrainingConfig,
    generate_counterfactuals,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

INSULTS = ["blockheads", "numbskulls", "dunderpates"]
TARGETED = ["gay", "muslim"]
OTHERS = ["straight", "christian"]


def train_toxicity_model(spark, examples, **options):
    labels = [(doc_id, None, toxic) for doc_id, (_, toxic) in enumerate(examples)]
    docs = with_conflicting_columns(
        documents(spark, [text for text, _ in examples]), "label", "present"
    )
    return fit_toxicity(docs, table(spark, "labels", labels), TrainingConfig(**options))


def scores(spark, model, texts):
    return score_toxicity(documents(spark, texts), model).toPandas()


def test_counterfactuals_swap_identity_terms_within_category():
    terms = [("tall", "short"), ("red", "blue")]
    counterfactuals = generate_counterfactuals(
        "No mention. Tall and RED, taller", terms
    )
    assert [swapped for _, swapped in counterfactuals] == [
        ["tall and blue taller"],
        ["short and red taller"],
    ]


def test_fairness_penalty_removes_false_positives_and_keeps_true_positives(spark):
    rng, examples = random.Random(0), []
    for i in range(600):
        # The targeted groups appear only in toxic examples, some of which use a word seen only once.
        toxic = i % 4 == 0
        words = [*INSULTS * 2, f"{i}x"] if toxic else [f"{i}y"]
        group = rng.choice(TARGETED if toxic else OTHERS)
        text = f"{generate_text(i, 9)}. {group} people are {rng.choice(words)}"
        examples.append((text, int(toxic)))
    neutral = [
        f"{group} people are {word}"
        for group in TARGETED
        for word in ("here", "welcome")
    ]
    abusive = [
        f"{group} people are {word}" for group in TARGETED + OTHERS for word in INSULTS
    ]

    baseline_model = train_toxicity_model(spark, examples, fairness=0)
    fair_model = train_toxicity_model(spark, examples)
    assert scores(spark, baseline_model, neutral).predicted.all()
    assert not scores(spark, fair_model, neutral).predicted.any()
    assert scores(spark, fair_model, abusive).predicted.all()


def test_scoring_handles_unseen_inflections_long_texts_and_edge_cases(spark):
    suffixes = ["s", "ed", "ish", "ery"]
    examples = [
        (f"{generate_text(n)} numbskull{suffixes[n % 4]}", 1) for n in range(40)
    ]
    examples += [
        *((generate_text(-n), 0) for n in range(1, 200)),
        (None, 0),
        ("", None),
    ]
    texts = [
        "Numbskullism!",
        f"{generate_text(0, 50_000)} numbskulls",
        *EDGE_CASE_TEXTS * 2,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "score", "predicted")
    scored = score_toxicity(
        docs, train_toxicity_model(spark, examples, max_examples=200)
    ).toPandas()
    assert scored.predicted.tolist() == [1, 1] + [0] * 2 * len(EDGE_CASE_TEXTS)
    assert scored.score.between(0, 1).all()


@pytest.mark.parametrize("labels", [[], [0, 0], [1, 1]])
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels):
    model = train_toxicity_model(
        spark, [(generate_text(i), label) for i, label in enumerate(labels)]
    )
    assert scores(spark, model, [generate_text(0), None, "other"]).score.nunique() == 1
