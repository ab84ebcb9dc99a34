"""Test the output columns, digests and query plans of the named queries."""

import hashlib
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from eventlens.catalog import cross_check_sql
from eventlens.llm import queries, stages
from eventlens.llm.documents import read_table
from eventlens.llm.quality.signals import text_signals
from tests.builders import make_df
from tests.comparison import assert_rows, assert_tables_equal, explain
from tests.llm.corpus import (
    reference_token_ids,
    load_reference_tokenizer,
    reference_fingerprint,
    generate_text,
    make_near_threshold_vectors,
)

# The email address and numbers are synthetic test data.
PII_TEXT = "😀 +1 202 555 0143, 10.0.0.1 a@example.org ssn 078-05-1120"
DOCS = list(
    enumerate([PII_TEXT, None, "", *(generate_text(n, 25 * n) for n in range(1, 20))])
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("queries")
    vectors = [
        *make_near_threshold_vectors(120, 16).tolist(),
        None,
        [0.0] * 16,
        [None] * 16,
    ]
    tables = {
        "documents": make_df(spark, DOCS, "doc_id long, text string"),
        "embeddings": make_df(
            spark, enumerate(vectors), "vec_id long, embedding array<float>"
        ),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), directory / f"{name}.parquet")
    return str(directory)


def test_embedding_near_duplicates_match_cross_check_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
        )
        statement = cross_check_sql(queries.embedding_near_duplicates)
        expected = connection.sql(statement).to_arrow_table()
    assert_tables_equal(queries.embedding_near_duplicates(spark, data_dir), expected)


def test_pii_spans_are_listed_by_kind(spark, data_dir):
    base_spans = "email:28:41,ip:19:27,phone:2:17"
    expected = [(n, 0, 0, 0, 0, sha256(""), "") for n, _ in DOCS[1:]]
    expected.append((0, 1, 1, 0, 1, sha256(base_spans), f"{base_spans},ssn:46:57"))
    assert_rows(queries.personal_data_spans(spark, data_dir), expected)


def test_fingerprints_are_sixteen_hex_digits(spark, data_dir):
    expected = [
        (n, f"{reference_fingerprint(t, 3) % 2**64:016x}", n if t else 1)
        for n, t in DOCS
    ]
    assert_rows(queries.simhash_near_duplicates(spark, data_dir), expected)


def test_token_counts_and_digests_match_reference(spark, data_dir):
    tokenizer = load_reference_tokenizer()
    docs = [(n, text or "", reference_token_ids(tokenizer, text)) for n, text in DOCS]
    counts = [
        (n, len(text.encode()), len(ids), len(ids) > 512) for n, text, ids in docs
    ]
    digests = [
        (n, len(ids), sha256(",".join(map(str, ids))), sha256(t)) for n, t, ids in docs
    ]
    assert_rows(queries.token_counts(spark, data_dir), counts)
    assert_rows(queries.token_round_trip(spark, data_dir), digests)
    packed_lengths_df = (
        queries.packed_pieces(spark, data_dir)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
    )
    assert_rows(
        packed_lengths_df, [(n, len(ids) + 1, len(ids) + 1) for n, _, ids in docs]
    )


def test_language_model_holds_out_ten_percent_of_docs(spark, data_dir):
    result_df = queries.language_model_scores(spark, data_dir).select(
        "doc_id", "held_out"
    )
    assert_rows(
        result_df, [(n, zlib.crc32(str(n).encode()) % 10 == 0) for n, _ in DOCS]
    )


def test_pii_and_quality_plans_have_no_python_udfs_or_shuffles(spark, data_dir):
    docs_df = read_table(spark, data_dir, "documents")
    results = [queries.personal_data_spans(spark, data_dir), text_signals(docs_df)]
    results.append(queries.quality_verdicts(spark, data_dir))
    results.append(stages.mask_personal_data(spark, docs_df, data_dir))
    assert not any(
        re.search("Python|Pandas|Arrow|Exchange", explain(df)) for df in results
    )
