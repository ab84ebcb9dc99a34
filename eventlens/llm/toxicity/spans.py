"""Extract spans, the short strings that the kernel compares. They cover every letter of a text.

A span is a lowercased word with punctuation removed, so "I.d.i.o.t!" becomes "idiot". Spaced-out
letters are joined into a word. A word with internal punctuation also yields its parts, and a long
word is split into overlapping windows.
"""

import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventlens.llm.ragged import Ragged, lengths_to_offsets

MAX_SPAN_LENGTH = 24
MIN_PART_LENGTH = 3
ALPHANUMERIC_PATTERN = re.compile(r"[^\W_]+")


def _split_irregular_word(word: str) -> list[str]:
    parts = ALPHANUMERIC_PATTERN.findall(word)
    stride = MAX_SPAN_LENGTH // 2
    return [
        text[start : start + MAX_SPAN_LENGTH]
        for text in {
            "".join(parts),
            *(part for part in parts if len(part) >= MIN_PART_LENGTH),
        }
        for start in range(0, max(len(text) - stride, bool(text)), stride)
    ]


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return an array of words and, for each text, its indices into that array."""
    tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    encoded = tokens.values.dictionary_encode()
    words = pc.utf8_trim(encoded.dictionary, string.punctuation)
    indices = encoded.indices.to_numpy().copy()
    offsets = tokens.offsets.to_numpy().astype(np.int64)

    is_single_char = (pc.utf8_length(words).to_numpy() == 1)[indices]
    continues_run = np.append(is_single_char, False) & np.append(False, is_single_char)
    continues_run[offsets] = False
    runs = np.flatnonzero(np.diff(continues_run)).reshape(-1, 2) + [0, 1]
    starts, ends = runs[runs[:, 1] - runs[:, 0] >= MIN_PART_LENGTH].T
    letters = Ragged.from_ranges(indices, starts, ends)
    joined_words = Ragged.from_binary(words).take(letters.values).merge(letters.offsets)
    indices[starts] = len(words) + np.arange(len(starts))
    return pa.concat_arrays([words, joined_words.to_binary().cast(words.type)]), Ragged(
        indices, offsets
    )


def extract_spans(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return an array of distinct spans and, for each text, its indices into that array."""
    words, indices = _tokenize_words(texts)
    is_plain = pc.and_(
        pc.utf8_is_alnum(words), pc.less_equal(pc.utf8_length(words), MAX_SPAN_LENGTH)
    )
    plain_words = words.filter(is_plain)
    split_words = [
        _split_irregular_word(word)
        for word in words.filter(pc.invert(is_plain)).to_pylist()
    ]
    irregular_spans = pa.array(split_words, pa.list_(words.type))

    encoded = pa.concat_arrays(
        [plain_words, irregular_spans.flatten()]
    ).dictionary_encode()
    span_counts = np.append(
        np.ones(len(plain_words), int), irregular_spans.value_lengths().to_numpy()
    )
    word_to_row = np.argsort(
        np.argsort(~np.asarray(is_plain), kind="stable"), kind="stable"
    )
    spans_by_word = Ragged(encoded.indices.to_numpy(), lengths_to_offsets(span_counts))
    return encoded.dictionary, spans_by_word.take(word_to_row[indices.values]).merge(
        indices.offsets
    )
