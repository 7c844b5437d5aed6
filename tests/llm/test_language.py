from itertools import permutations

import pytest

from skyledger.llm import language
from skyledger.llm.language import fit_languages, identify_languages, filter_by_language
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

UNKNOWN_SCRIPT = "текст письмом которого модель никогда не видела"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 200, lang), lang)
        for seed in range(20)
        for lang in SYLLABLES
    ]
    rows += [
        (None, None, "dd"),
        (1, "123", "ee"),
        (2, UNKNOWN_SCRIPT, None),
        (3, "zzz", "und"),
    ]
    return fit_languages(table(spark, "documents", rows))


def mixed(**word_counts):
    return " ".join(
        generate_text("unseen", count, lang) for lang, count in word_counts.items()
    )


def test_learns_only_languages_with_alphabetic_text(model):
    assert model.languages == list(SYLLABLES)


def test_identifies_languages_and_their_proportions(spark, model):
    mixtures = [
        {"aa": 100},
        {"bb": 3},
        {"aa": 70, "cc": 30},
        {"aa": 100, "bb": 250, "cc": 150},
    ]
    # The end of a long document must be weighted the same as the beginning.
    mixtures.append({"aa": 20_000, "bb": 60_000})
    predictions = collect_by_id(
        identify_languages(documents(spark, [mixed(**m) for m in mixtures]), model)
    )
    for doc_id, mixture in enumerate(mixtures):
        proportions = {
            lang: n_words / sum(mixture.values()) for lang, n_words in mixture.items()
        }
        assert predictions[doc_id].languages == pytest.approx(proportions, abs=0.02)
        assert predictions[doc_id].lang_pred == max(proportions, key=proportions.get)
        assert (
            predictions[doc_id].score
            == predictions[doc_id].languages[predictions[doc_id].lang_pred]
        )


def test_supports_any_number_of_languages_per_text(spark):
    alphabets = dict(zip("pqrstu", ["abcd", "efgh", "ijkl", "mnop", "qrst", "uvwx"]))
    texts = {
        lang: " ".join(map("".join, permutations(alphabet)))
        for lang, alphabet in alphabets.items()
    }
    model = fit_languages(
        table(spark, "documents", [(0, texts[lang], lang) for lang in texts])
    )
    texts["und"] = " ".join((UNKNOWN_SCRIPT.split() * 4)[:24])
    language_sets = [list(texts)[:size] for size in range(1, len(texts) + 1)]
    docs = documents(
        spark, [" ".join(map(texts.get, langs)) for langs in language_sets]
    )
    predictions = collect_by_id(identify_languages(docs, model))
    for doc_id, langs in enumerate(language_sets):
        proportions = dict.fromkeys(langs, 1 / len(langs))
        assert predictions[doc_id].languages == pytest.approx(proportions, abs=0.02)


def test_penalty_prevents_single_word_from_adding_a_language(spark, model):
    docs = documents(spark, [mixed(aa=100, bb=1)])
    assert identify_languages(docs, model).first().languages == {"aa": 1.0}
    unpenalised = identify_languages(docs, model, language.MixtureConfig(penalty=0))
    assert {"aa", "bb"} <= unpenalised.first().languages.keys()


def test_handles_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, UNKNOWN_SCRIPT]
    docs = with_conflicting_columns(documents(spark, texts), "score", "languages")
    rows = identify_languages(docs.union(docs), model).collect()
    assert rows[: len(texts)] == rows[len(texts) :]
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 <= row.score <= has_letter and row["a.b"] == "extra"
    assert (rows[-1].languages, rows[-1].score) == ({"und": 1.0}, 0)


def test_filter_keeps_mixtures_of_target_languages(spark, model):
    texts = [mixed(aa=30, bb=30, cc=30), mixed(bb=50), UNKNOWN_SCRIPT, None, "12 34"]
    docs = with_conflicting_columns(documents(spark, texts), "score", "languages")
    assert filter_by_language(docs, model).collect() == docs.head(2)
    assert list(collect_by_id(filter_by_language(docs, model, wanted=["bb"]))) == [1]
    assert list(collect_by_id(filter_by_language(docs, fit_languages(docs)))) == [
        0,
        1,
        2,
    ]


def test_rejects_high_cardinality_lang_column(spark):
    with pytest.raises(ValueError, match="different values"):
        fit_languages(
            table(spark, "documents", [(n, "text", str(n)) for n in range(300)])
        )
