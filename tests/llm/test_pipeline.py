"""Test each stage and the end-to-end pipeline. All toxic text and PII here are synthetic."""

import zlib
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from eventlens.llm import stages
from tests.builders import list_parquet_files, make_df
from tests.comparison import assert_rows, assert_tables_equal
from tests.llm.corpus import (
    reference_token_ids,
    load_reference_tokenizer,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

CLEAN_DOCS = {n: generate_text(n, 150) for n in range(150)}
TOXIC_DOCS = {
    n: f"{generate_text(n, 80)} You idiot. {generate_text(-n, 20)}"
    for n in range(200, 230)
}
LOW_QUALITY_DOCS = {
    n: "$$$ ".join(generate_text(n, 100).split()) for n in range(300, 315)
} | {315: "short", 316: None}
DUPLICATE_DOCS = {
    400: CLEAN_DOCS[1],
    401: CLEAN_DOCS[2].replace("ba", "BA"),
    402: CLEAN_DOCS[2].replace(" ", "  "),
}
PII_DOCS = {500: f"{generate_text(500, 3000)} Write to someone@example.org today."}


def documents(spark, docs):
    return make_df(
        spark,
        [(n, t, "xx", None, t and len(t) or None) for n, t in docs],
        DOCUMENTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | TOXIC_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | PII_DOCS
    documents(spark, texts.items()).write.parquet(f"{directory}/documents.parquet")
    labels = [(n, int(n in TOXIC_DOCS)) for n in texts if n % 3]
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{directory}/labels.parquet"
    )
    return str(directory)


def test_pipeline_filters_masks_and_packs_end_to_end(spark, data_dir, root):
    pieces = (
        corpus_pipeline.run(spark, data_dir, root).orderBy("doc_id", "start").collect()
    )
    remaining = CLEAN_DOCS | TOXIC_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | PII_DOCS
    for stage, dropped in [
        ("1_quality", LOW_QUALITY_DOCS),
        ("2_toxicity", TOXIC_DOCS),
        ("3_near_duplicates", DUPLICATE_DOCS),
    ]:
        remaining = {n: text for n, text in remaining.items() if n not in dropped}
        stage_df = spark.read.parquet(f"{root}/{stage}")
        assert_tables_equal(stage_df, documents(spark, remaining.items()))

    remaining[500] = PII_DOCS[500].replace("someone@example.org", "<EMAIL>")
    masked_df = spark.read.parquet(f"{root}/4_personal_data")
    assert_tables_equal(masked_df, documents(spark, remaining.items()))
    tokenizer = load_reference_tokenizer()
    expected_ids = [
        token_id
        for text in remaining.values()
        for token_id in (*reference_token_ids(tokenizer, text), 1)
    ]
    assert (
        np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
        == expected_ids
    )
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)


DUPLICATE_ID_DOCS = [
    (1, CLEAN_DOCS[1]),
    (1, CLEAN_DOCS[1]),
    (1, TOXIC_DOCS[200]),
    (1, LOW_QUALITY_DOCS[300]),
    (None, CLEAN_DOCS[1]),
]
DUPLICATE_ID_DOCS += [
    (None, CLEAN_DOCS[3]),
    (None, TOXIC_DOCS[201]),
    (None, None),
    (2, ""),
    (3, None),
]


@pytest.mark.parametrize(
    ("stage", "staying"),
    [
        (stages.drop_low_quality, [0, 1, 2, 4, 5, 6]),
        (stages.drop_toxic, [0, 1, 3, 4, 5, 7, 8, 9]),
        (stages.drop_near_duplicates, [0, 2, 3, 5, 6, 8]),
        (stages.mask_personal_data, range(10)),
    ],
)
def test_stage_handles_duplicate_and_null_ids_and_preserves_columns(
    spark, data_dir, stage, staying
):
    docs_df = with_conflicting_columns(documents(spark, DUPLICATE_ID_DOCS))
    result_df = stage(spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert_rows(
        result_df.select("doc_id", "text", "key"),
        [(*DUPLICATE_ID_DOCS[n], "extra") for n in staying],
    )


@pytest.mark.parametrize("docs", [[], make_edge_case_docs()], ids=["empty", "odd"])
def test_pipeline_handles_empty_and_edge_case_input(spark, data_dir, root, docs):
    docs_df = with_conflicting_columns(documents(spark, docs))
    packed_df = stages.run_stages(corpus_pipeline.STAGES, docs_df, data_dir, root)
    assert packed_df.filter(packed_df.start == 0).count() == (4 if docs else 0)


def test_failed_run_resumes_after_last_completed_stage(spark, root):
    def failing_stage(spark, df, _):
        return df.selectExpr("raise_error('stopped') IS NULL")

    docs_df = documents(spark, CLEAN_DOCS.items())
    first_stage = ("masking", stages.mask_personal_data)
    with pytest.raises(Exception, match="stopped"):
        stages.run_stages([first_stage, ("second", failing_stage)], docs_df, "", root)
    first_stage_files = list_parquet_files(Path(root, "1_masking"))
    result_df = stages.run_stages(
        [first_stage, ("second", stages.mask_personal_data)], docs_df, "", root
    )
    assert (
        result_df.count() == len(CLEAN_DOCS)
        and first_stage_files
        and first_stage_files <= list_parquet_files(root)
    )
