"""Test the built-in jobs and the corpus pipeline on sample, edge-case and empty inputs."""

import zlib
from concurrent.futures import ThreadPoolExecutor
from itertools import chain

import pytest

import corpus_pipeline
from skyledger.llm import jobs, statements
from skyledger.session import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    run_sql,
    stored,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_rows

PAGE_JOBS = [jobs.archived_pages, jobs.url_verdicts]
DOCUMENT_JOBS = [
    jobs.duplicate_groups,
    jobs.text_likelihoods,
    jobs.quality_resampling,
    jobs.language_mixtures,
    jobs.quality_verdicts,
    jobs.token_checksums,
    jobs.benchmark_leaks,
    jobs.toxicity_scores,
]


@pytest.fixture(scope="module")
def folders(spark, sample_inputs, tmp_path_factory):
    indexed_texts = list(enumerate(EDGE_CASE_TEXTS * 2, -3))
    edge_case_tables = {
        "documents": [
            (doc_id, text, [None, "aa"][doc_id % 2]) for doc_id, text in indexed_texts
        ],
        "pages": [(page_id, text, text) for page_id, text in indexed_texts],
        "labels": [
            (doc_id, [0, 1, None][doc_id % 3], doc_id % 2)
            for doc_id, _ in indexed_texts
        ],
        "benchmark": indexed_texts[:9],
    }
    return {
        "sample": sample_inputs,
        "odd": write_tables(spark, tmp_path_factory.mktemp("odd"), **edge_case_tables),
        "empty": write_tables(spark, tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def result(spark, folders):
    """Look up a job's output by dataset. Jobs run concurrently because small ones mostly wait."""
    pool = ThreadPoolExecutor(5)
    futures = {
        (job, name): pool.submit(
            lambda job, input_dir: job(spark, input_dir).toArrow(), job, input_dir
        )
        for job in (corpus_pipeline.run, *DOCUMENT_JOBS, *PAGE_JOBS)
        for name, input_dir in folders.items()
    }
    yield lambda job, name="sample": futures[job, name].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def judged(result, sample_inputs):
    """Return a function that joins a job's sample output with the documents and their labels."""
    labelled_docs = stored(sample_inputs, "documents").merge(
        stored(sample_inputs, "labels"), "left"
    )
    return lambda job: result(job).to_pandas().merge(labelled_docs)


@pytest.mark.parametrize("name", ["sample", "odd", "empty"])
@pytest.mark.parametrize("job", DOCUMENT_JOBS + PAGE_JOBS)
def test_job_returns_one_row_per_input_row(result, folders, job, name):
    ids = stored(folders[name], "pages" if job in PAGE_JOBS else "documents").iloc[:, 0]
    output = result(job, name)
    assert sorted(output[0].to_pylist()) == sorted(ids)
    columns_with_nulls = {
        column for column in output.schema.names if output[column].null_count
    }
    assert columns_with_nulls <= {"rule", "refers_to"}


@pytest.mark.parametrize("name", ["sample", "odd", "empty"])
@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.duplicate_groups, statements.DUPLICATE_GROUPS_SQL),
        (jobs.archived_pages, statements.ARCHIVED_PAGES_SQL),
    ],
    ids=["duplicate_groups", "archived_pages"],
)
def test_job_matches_equivalent_sql(result, folders, job, statement, name):
    assert_same_rows(result(job, name), run_sql(folders[name], statement))


@pytest.mark.parametrize(
    "job, fold, folds",
    [
        (jobs.language_mixtures, 0, 5),
        (jobs.text_likelihoods, 0, 10),
        (jobs.toxicity_scores, 1, 3),
    ],
)
def test_held_out_fold_is_assigned_by_doc_id_hash(result, job, fold, folds):
    for row in result(job, "odd").to_pylist():
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
        )


def test_models_generalize_to_held_out_documents(judged):
    languages = judged(jobs.language_mixtures).query("held_out")
    assert (languages.lang_pred == languages.lang).mean() > 0.98

    toxicity = judged(jobs.toxicity_scores).query("held_out")
    toxic, non_toxic = (
        toxicity.score[toxicity.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (toxic[:, None] > non_toxic).mean() > 0.8 and (
        non_toxic >= 0.7
    ).mean() < 0.05

    median_perplexity = (
        judged(jobs.text_likelihoods).groupby("held_out").perplexity.median()
    )
    assert median_perplexity[True] < min(200, 1.2 * median_perplexity[False])


def test_both_quality_filters_agree_with_labels(judged):
    resampling_keep_rate = (
        judged(jobs.quality_resampling).groupby("quality").kept.mean()
    )
    assert resampling_keep_rate[1] > 0.99 and resampling_keep_rate[0] < 0.3
    rule_keep_rate = (
        judged(jobs.quality_verdicts)
        .query("n_words >= 10")
        .groupby("quality")
        .kept.mean()
    )
    assert rule_keep_rate[1] > 0.98 and rule_keep_rate[0] < 0.05


def test_flags_document_iff_it_contains_benchmark_text(judged, sample_inputs):
    items = stored(sample_inputs, "benchmark").text.str.casefold()
    flagged = judged(jobs.benchmark_leaks)
    contains_item = [
        any(item in text for item in items) for text in flagged.text.str.casefold()
    ]
    assert any(contains_item) and flagged.contaminated.tolist() == contains_item


def test_pipeline_outputs_token_ids(result):
    sample, edge_cases, empty = (
        result(corpus_pipeline.run, name) for name in ("sample", "odd", "empty")
    )
    assert sample.schema == edge_cases.schema == empty.schema
    assert 700 < len(sample) < 900 and not len(empty)
    assert (
        list(map(len, sample["token_ids"].to_pylist()))
        == sample["n_tokens"].to_pylist()
    )


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    item = generate_text("item", 30)
    texts_by_stage = {
        "language_id": [None, "", "12 34"],
        "quality_classifier": [
            generate_text(f"junk {n}").replace(" ", " ### ") for n in range(20)
        ],
        "near_dedup": [
            generate_text(0, 200),
            replace_random_words(generate_text(1, 200), 2, 0),
        ],
        "decontamination": [f"{generate_text('host', 100)} {item}"],
    }
    clean_rows = [(doc_id, generate_text(doc_id, 200), "aa") for doc_id in range(100)]
    expected_drops = {
        stage: [(1000 * stage_number + n, text, "aa") for n, text in enumerate(texts)]
        for stage_number, (stage, texts) in enumerate(texts_by_stage.items(), 1)
    }
    expected_drops["near_dedup"].append(clean_rows[5])
    rows = [
        *clean_rows,
        (None, generate_text("unnamed", 200), None),
        *chain(*expected_drops.values()),
    ]
    # With these labels, 105 of the 125 texts that contain letters are estimated to be high quality.
    labels = [(n, 1) for n in range(62)] + [
        (row[0], 0) for row in expected_drops["quality_classifier"]
    ]
    input_dir = write_tables(
        spark, tmp_path, documents=rows, labels=labels, benchmark=[(0, item)]
    )

    docs = with_conflicting_columns(
        jobs.read_table(spark, input_dir, "documents"), "score", "kept", "text_hash"
    )
    columns, (*filters, (_, encode)) = docs.columns, corpus_pipeline.STAGES
    for name, stage in filters:
        docs = materialize(stage(spark, docs, input_dir))
        for row in expected_drops[name]:
            rows.remove(row)
        assert docs.columns == columns
        assert sorted((row[:3] for row in docs.collect()), key=repr) == sorted(
            rows, key=repr
        ), name
    assert encode(spark, docs, input_dir).count() == len(rows)
