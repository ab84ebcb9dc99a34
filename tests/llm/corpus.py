"""Small synthetic corpora and reference implementations shared by the LLM tests."""

import os
import random
import re
import string
from pathlib import Path

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.builders import make_df

Docs = list[tuple[int | None, str | None]]

SYLLABLES = "ba ke ri mo lu na se ti vo ga pe du fa zé ñu ßa".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "One",
    "Two WORDS",
    "  padded   with  spaces \n\n and lines\t ",
    "ÉCOLE École İstanbul ΣΊΣΥΦΟΣ straße",
    "no\u00a0break\u00a0 em\u2003 wide\u3000 next\u0085 unit\x1f end\u2028 x",
    "emoji 😀😀 👩\u200d👩\u200d👧 and e\u0301 marks \ufeff\ufffd",
    "中文没有空格。日本語のテキストも。" * 40,
    "it's they're I'll 'quoted' don't 's",
    "before<|endoftext|>after <|endoftext|>  <|endoftext|> <|endoftext",
    "nul\0byte 12345 3.14 ▁ ▁▁ a ▁b",
    "x" * 3000,
    "la " * 2000,
]

# Output and intermediate column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = """score kept fingerprint component_id ids length start spans words lines votes role row
key group piece rank offset toxic n_tokens tile root block position count""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences and lines of synthetic words, deterministically for a given seed."""
    rng, parts = random.Random(seed), []
    for _ in range(num_words):
        parts.append("".join(rng.choices(SYLLABLES, k=rng.choice((1, 2, 3, 3)))))
        parts.append(rng.choices((" ", ", ", ". ", ".\n"), (85, 5, 8, 2))[0])
    return "".join(parts[:-1]) + "."


def make_edge_case_docs(*texts: str) -> Docs:
    """Build docs from `texts`, adding edge-case texts, a very long text, and duplicate and null IDs."""
    docs = list(enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(-1, 40_000)]))
    duplicate_doc = (9000, generate_text(9000, 120))
    null_id_docs = [(None, generate_text(9002, 70)), (None, None)]
    return [
        *docs,
        duplicate_doc,
        duplicate_doc,
        (9000, generate_text(9001, 90)),
        *null_id_docs,
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_docs_df(spark: SparkSession, docs: Docs) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, docs, "doc_id long, text string")
    ).coalesce(3)


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def load_reference_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_words(text: str | None) -> list[str]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None, shingle_size: int) -> int:
    words = reference_words(text)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + shingle_size]).encode(), 42)
        for n in starts
    ]
    majority_bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return signed(sum(1 << bit for bit in majority_bits))


def make_near_threshold_vectors(count: int, dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(6, dimensions))[rng.integers(0, 6, count)]
    return (centroids + rng.normal(size=(count, dimensions)) * 0.36) * rng.lognormal(
        size=(count, 1)
    )


def reference_connected_components(nodes: list, is_linked) -> list[int]:
    """Label each node with the lowest index in its connected component, using brute-force DFS."""
    component_ids = [None] * len(nodes)
    for start in range(len(nodes)):
        stack = [start] if component_ids[start] is None else []
        while stack:
            if component_ids[current := stack.pop()] is None:
                component_ids[current] = start
                stack += [
                    n for n, node in enumerate(nodes) if is_linked(nodes[current], node)
                ]
    return component_ids
