"""Test the pipeline stages on a small corpus with injected defects. The password is fake."""

import pytest

import corpus_pipeline
from haulsight.llm.corpus import materialize
from haulsight.sources.tables import create_local_dataframe
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_random_words,
    make_rows,
    check_and_collect_documents,
    generate_text,
    make_row,
    run_cases_concurrently,
)
from tests.support import to_multiset

CLEAN_DOCUMENTS = make_rows(generate_text(n, 200) for n in range(100, 220))
JUNK_ROW = make_row(500, generate_text(500, 200).replace(" ", "### "))
DUPLICATE_ROWS = [
    make_row(501, CLEAN_DOCUMENTS[0][1]),
    make_row(502, replace_random_words(CLEAN_DOCUMENTS[1][1], 0, 1)),
]
CONTAMINATED_ROW = make_row(
    503, f"{generate_text(503, 150)} {generate_text(999, 12)} {generate_text(504, 50)}"
)
SECRET_ROW = make_row(505, f"{generate_text(505, 200)} password=madeup123")
ROWS = [*CLEAN_DOCUMENTS, JUNK_ROW, *DUPLICATE_ROWS, CONTAMINATED_ROW, SECRET_ROW]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (ROWS, DOCUMENT_SCHEMA),
        "labels": (
            [(r[0], 1) for r in CLEAN_DOCUMENTS] + [(500, 0), (501, None)],
            "doc_id long, quality int",
        ),
        "benchmark": ([(1, generate_text(999, 12))], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        create_local_dataframe(spark, rows, schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )

    def collect_stage_outputs(rows):
        docs_df = create_documents_df(spark, rows)
        outputs = []
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs_df = materialize(stage(spark, docs_df, str(data_dir)))
            outputs.append(check_and_collect_documents(docs_df))
        return [
            *outputs,
            corpus_pipeline.encode(spark, docs_df, str(data_dir)).collect(),
        ]

    def make_stage_case(stage):
        return lambda: stage(
            spark, create_documents_df(spark, EDGE_CASE_ROWS), str(data_dir)
        ).collect()

    cases = {
        "planted": lambda: collect_stage_outputs(ROWS),
        "empty": lambda: collect_stage_outputs([]),
        "whole": lambda: corpus_pipeline.run(spark, str(data_dir)).collect(),
    }
    return run_cases_concurrently(
        spark,
        cases
        | {name: make_stage_case(stage) for name, stage in corpus_pipeline.STAGES},
    )


def test_each_stage_removes_only_its_target_defect(results):
    filtered, deduplicated, decontaminated, redacted, encoded = results[
        "planted"
    ].result()
    assert to_multiset(filtered) == to_multiset(
        [*CLEAN_DOCUMENTS, *DUPLICATE_ROWS, CONTAMINATED_ROW, SECRET_ROW]
    )
    assert to_multiset(deduplicated) == to_multiset(
        [*CLEAN_DOCUMENTS, CONTAMINATED_ROW, SECRET_ROW]
    )
    assert to_multiset(decontaminated) == to_multiset([*CLEAN_DOCUMENTS, SECRET_ROW])
    assert to_multiset(redacted) == to_multiset(
        [*CLEAN_DOCUMENTS, make_row(505, f"{generate_text(505, 200)} [REDACTED]")]
    )
    assert to_multiset((r.doc_id, r.decoded) for r in encoded) == to_multiset(
        r[:2] for r in redacted
    )


def test_run_applies_all_stages(results):
    assert sorted(results["whole"].result()) == sorted(results["planted"].result()[-1])


def test_empty_input_produces_empty_output(results):
    assert results["empty"].result() == [[]] * 5


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stages_preserve_edge_case_rows_except_duplicates(results, stage):
    duplicate_ids = to_multiset([-9, -9] if stage == "jaccard_join" else [])
    assert (
        to_multiset(r.doc_id for r in results[stage].result())
        == to_multiset(r[0] for r in EDGE_CASE_ROWS) - duplicate_ids
    )
