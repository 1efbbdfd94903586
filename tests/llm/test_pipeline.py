import random

import pytest

import corpus_pipeline
from tests.llm.brute_force import reference_token_ids
from tests.llm.building import (
    documents,
    apply_random_edits,
    table,
    collect_sorted_tuples,
    words,
)

VOCABULARY = words("vocabulary", 80)


def make_document_text(seed: int, count: int = 150) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=count))


BENCHMARK_ITEM = make_document_text(-1, 30)
# Synthetic cases: duplicates, benchmark contamination, a credential, low-quality text and edge cases.
CLEAN_DOCS = [(n, make_document_text(n)) for n in range(2, 60)] + [
    (None, make_document_text(70)),
    (71, make_document_text(71, 3_000)),
]
INJECTED_DOCS = [
    (100, make_document_text(2)),
    (101, apply_random_edits(0, make_document_text(3), 1)),
    CLEAN_DOCS[4],
    (102, f"{make_document_text(80)} {apply_random_edits(1, BENCHMARK_ITEM, 4)}"),
    (103, f'{make_document_text(81)} token = "q7Zp2LxV9mRt4KwB8nYc3HdF" end'),
    *((n, " | ".join(make_document_text(n).upper().split())) for n in range(200, 230)),
    (104, None),
    (105, ""),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, 1, 0) for n in range(2, 40)] + [(n, 0, 0) for n in range(200, 215)]
    documents(spark, CLEAN_DOCS + INJECTED_DOCS).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    table(spark, "labels", labels).write.parquet(f"{input_dir}/labels.parquet")
    table(spark, "benchmark", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def test_pipeline_resumes_after_interruption_and_applies_all_stages(
    spark, corpus_dir, tmp_path, stop_before
):
    stop_before("decontamination")
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    completed_files = sorted(tmp_path.glob("[12]-*/*"))
    pieces_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    assert sorted(tmp_path.glob("[12]-*/*")) == completed_files

    stage_dfs = [
        spark.read.parquet(str(stage_dir))
        for stage_dir in sorted(tmp_path.glob("[1-4]-*"))
    ]
    assert all(df.dtypes == documents(spark, []).dtypes for df in stage_dfs)
    assert [df.count() - len(CLEAN_DOCS) for df in stage_dfs] == [5, 2, 1, 1]
    expected = [*CLEAN_DOCS, (103, f'{make_document_text(81)} [SECRET]" end')]
    assert collect_sorted_tuples(stage_dfs[-1]) == collect_sorted_tuples(
        documents(spark, expected)
    )
    token_counts = dict(pieces_df.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        doc_id: len(reference_token_ids(text)) for doc_id, text in expected
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, corpus_dir, name, stage):
    assert stage(spark, documents(spark, []), corpus_dir).count() == 0


def test_redaction_preserves_rows_with_null_or_empty_text(spark, corpus_dir):
    df = documents(spark, [(None, None), (1, ""), (1, "")])
    assert collect_sorted_tuples(
        corpus_pipeline.redact_secrets(spark, df, corpus_dir)
    ) == collect_sorted_tuples(df)
