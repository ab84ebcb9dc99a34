"""Test token counting, encoding and decoding against the reference tokenizer libraries."""

import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventlens.llm.ragged import Ragged, balanced_slices
from eventlens.llm.tokens import encoding, vocabulary
from eventlens.llm.tokens.chunks import split_into_chunks, repair_boundaries
from eventlens.llm.tokens.counting import count_tokens, split_long_texts
from eventlens.llm.tokens.encoding import decode_ids, encode_documents
from eventlens.llm.tokens.vocabulary import TokenizerFile, encoder_of
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpus import (
    make_docs_df,
    reference_token_ids,
    load_reference_tokenizer,
    make_edge_case_docs,
    generate_text,
    tokenizer_path,
)

BYTE_BPE = TokenizerFile.read("byte_bpe_50k.json")
REFERENCE_TOKENIZER = load_reference_tokenizer()

FRAGMENTS = [
    *"ab's1. \n\t\u00a0\u2003é😀中",
    "  ",
    " the",
    "ing",
    "<|endoftext|>",
    "<|",
    "aaaa",
]
FRAGMENTS += [*",\r\x0b\x1c", "'ll", "endoftext", "|>"]
edge_case_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12
).map("".join)


def to_ragged(texts: list[str]) -> Ragged:
    return Ragged.from_binary(pa.array(texts, pa.string()))


def encode_and_repair_joins(
    chunked_texts: list[list[str]], tokenizer: TokenizerFile
) -> list[list[int]]:
    encoder = encoder_of(tokenizer)
    chunk_ids = encoder.encode(
        to_ragged([chunk for chunks in chunked_texts for chunk in chunks])
    )
    ids = chunk_ids.merge(np.cumsum([0, *map(len, chunked_texts)]))
    boundaries = np.setdiff1d(chunk_ids.offsets, ids.offsets)
    return repair_boundaries(ids, boundaries, encoder).to_lists().to_pylist()


@settings(max_examples=300, deadline=None)
@given(st.lists(edge_case_texts, max_size=6))
def test_per_word_encoding_matches_reference(texts):
    ids = encoder_of(BYTE_BPE).encode(to_ragged(texts))
    assert ids.to_lists().to_pylist() == [
        reference_token_ids(REFERENCE_TOKENIZER, text) for text in texts
    ]
    assert encoder_of(BYTE_BPE).decode(ids).to_pylist() == texts


def test_word_cache_eviction_does_not_change_ids(monkeypatch):
    monkeypatch.setattr(vocabulary, "REMEMBERED_WORD_BYTES", 3000)
    for text in (generate_text(seed, 200) for seed in range(20)):
        ids = encoder_of(BYTE_BPE).encode(to_ragged([text]))
        assert ids.values.tolist() == reference_token_ids(REFERENCE_TOKENIZER, text)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(edge_case_texts, min_size=1, max_size=6), min_size=1, max_size=4)
)
def test_boundary_repair_handles_arbitrary_splits(chunked_texts):
    expected = [
        reference_token_ids(REFERENCE_TOKENIZER, "".join(chunks))
        for chunks in chunked_texts
    ]
    assert encode_and_repair_joins(chunked_texts, BYTE_BPE) == expected


@pytest.fixture(scope="module")
def merging_across_spaces() -> TokenizerFile:
    merges = [
        ["a", "Ġ"],
        ["Ġ", "b"],
        ["aĠ", "aĠ"],
        ["b", "aĠ"],
        ["aĠaĠ", "aĠaĠ"],
        ["Ġb", "Ġb"],
    ]
    config = json.loads(BYTE_BPE.content)
    tokens = ["a", "b", "Ġ", *map("".join, merges)]
    config["model"] |= {
        "vocab": {token: n for n, token in enumerate(tokens)},
        "merges": merges,
    }
    config["pre_tokenizer"]["use_regex"], config["added_tokens"] = False, []
    return TokenizerFile("hand_made.json", json.dumps(config).encode())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "a", " b"])).map("".join), min_size=1
    )
)
def test_repair_window_expands_until_tokens_match(merging_across_spaces, chunks):
    reference = Tokenizer.from_buffer(merging_across_spaces.content)
    assert encode_and_repair_joins([chunks], merging_across_spaces) == [
        reference_token_ids(reference, "".join(chunks))
    ]


def test_chunk_boundaries_are_content_defined():
    passage = generate_text(1, 600)
    chunks, row_indices = split_into_chunks(
        to_ragged([f"{generate_text(2, 33)} {passage}", f"é{passage} end"]), 64
    )
    first, second = (
        {*chunks.to_binary().filter(row_indices == row).to_pylist()} for row in (0, 1)
    )
    assert sum(map(len, first & second)) > 0.85 * len(passage.encode())
    assert all(chunk.decode() for chunk in first | second)


@pytest.mark.parametrize(("chunk_bytes", "filter_bytes"), [(256, 1 << 20), (24, 8)])
def test_encode_documents_matches_reference(spark, chunk_bytes, filter_bytes):
    passage = generate_text(1, 300)
    docs = make_edge_case_docs(
        *(
            f"{generate_text(n, 7 * n)}{passage}{generate_text(-n, n)}"
            for n in range(2, 30)
        ),
        passage,
    )
    encoded_df = encode_documents(
        make_docs_df(spark, docs), BYTE_BPE, True, chunk_bytes, filter_bytes
    )
    assert_rows(
        encoded_df,
        [
            (n, reference_token_ids(REFERENCE_TOKENIZER, text), text or "")
            for n, text in docs
        ],
    )


def test_shared_passage_is_encoded_once(spark, monkeypatch):
    passage = generate_text(1, 3000)
    input_bytes = []
    map_texts = encoding.map_texts

    def spy_map_texts(texts_df, *args):
        input_bytes.append(texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0)
        return map_texts(texts_df, *args)

    monkeypatch.setattr(encoding, "map_texts", spy_map_texts)
    encode_documents(
        make_docs_df(spark, [(n, f"{n} {passage}") for n in range(30)]), BYTE_BPE
    )
    assert len(passage.encode()) < sum(input_bytes) < 3 * len(passage.encode())


def test_decoding_arbitrary_ids_matches_reference(spark):
    rng = np.random.default_rng(1)
    id_lists = [
        rng.integers(0, upper_bound, 30).tolist()
        for upper_bound in (256, 50257, 60000)
        for _ in range(40)
    ]
    ids_df = make_df(
        spark, enumerate([*id_lists, [50256, None], [], None]), "n long, ids array<int>"
    )
    texts = [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    decoded_df = ids_df.select("n", decode_ids(ids_df.ids, BYTE_BPE))
    assert_rows(decoded_df, list(enumerate([*texts, "<|endoftext|>", "", ""])))


def test_chunk_reuse_requires_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        encode_documents(
            make_docs_df(spark, []), TokenizerFile.read("word_bpe_49k.json")
        )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
@pytest.mark.parametrize("piece_bytes", [1, 1 << 16])
def test_token_counts_match_reference_for_any_split_size(spark, name, piece_bytes):
    docs = make_edge_case_docs(generate_text(1, 50))
    texts = [text or "" for _, text in docs]
    if name.endswith(".model"):
        ids = SentencePieceProcessor(model_file=tokenizer_path(name)).encode(texts)
    else:
        ids = load_reference_tokenizer(name).encode_batch(
            texts, add_special_tokens=False
        )
    counts_df = count_tokens(
        make_docs_df(spark, docs), TokenizerFile.read(name), piece_bytes, 50_000
    )
    expected = [
        (doc[0], len(text.encode()), len(token_ids))
        for doc, text, token_ids in zip(docs, texts, ids)
    ]
    assert_rows(counts_df, expected)
    assert encoder_of(TokenizerFile.read(name)).bytes_lost_at_cut == int(
        name.endswith(".model")
    )


def test_long_text_is_split_into_balanced_batches():
    starts, ends = split_long_texts(
        to_ragged(["short", generate_text(1, 20_000), ""]), 1000, 0
    )
    batch_bytes = [
        (ends - starts)[batch].sum() for batch in balanced_slices(ends - starts, 20_000)
    ]
    assert (ends - starts).max() < 1100 and max(batch_bytes) - min(batch_bytes) < 2200


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # Deliberately corrupted for the test.
    docs_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").alias("text")
    )
    assert_rows(
        count_tokens(docs_df, BYTE_BPE),
        [(0, 5, len(reference_token_ids(REFERENCE_TOKENIZER, "a\ufffdb")))],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(count_tokens(make_docs_df(spark, []), BYTE_BPE), [])
    assert_rows(encode_documents(make_docs_df(spark, []), BYTE_BPE), [])
