"""Tokenizer file loading and batch encoders backed by tokenizers and sentencepiece."""

import json
import os
import string
from array import array
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventlens.llm.ragged import Ragged, balanced_slices, lengths_to_offsets

# Mask of the bytes that can end a UTF-8 whitespace character. U+3000 is the highest such character.
ENDS_WHITE_SPACE = np.isin(
    np.arange(256),
    [
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ],
)

REMEMBERED_WORD_BYTES = 10 << 20
WORDS_PER_TEXT = 256

# Limit the input per call: the libraries hold on the order of 100 bytes per token until it returns.
BYTES_PER_CALL = 32 << 10


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizers `.json` file or a sentencepiece `.model` file.

    The content is serialized with the job, so only the submitting machine needs the file.
    """

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> "TokenizerFile":
        """Read the file from `directory`, which defaults to $TOKENIZER_DIR."""
        return cls(
            name, Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()
        )

    def is_byte_bpe(self) -> bool:
        """Return whether this is a byte-level BPE whose tokens reproduce the input bytes exactly."""
        if not self.name.endswith(".json"):
            return False
        config = json.loads(self.content)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        unsupported = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            model.get("dropout"),
        ]
        unsupported += [
            model.get("continuing_subword_prefix"),
            model.get("end_of_word_suffix"),
        ]
        for token in config["added_tokens"]:
            unsupported += [token["lstrip"], token["rstrip"], token["single_word"]]
            unsupported.append(" " in token["content"])
        return (
            "merges" in model
            and pre_tokenizer.get("type") == "ByteLevel"
            and not any(unsupported)
        )

    def require_byte_bpe(self) -> None:
        """Raise `ValueError` unless this is a plain byte-level BPE tokenizer."""
        if not self.is_byte_bpe():
            raise ValueError(f"{self.name} is not a plain byte-level BPE tokenizer")


class Encoder:
    """Base class for encoding rows of UTF-8 bytes without BOS/EOS tokens, truncation or padding."""

    # True if tokens never cross a space between two words.
    splits_words: bool

    def _encode_strings(self, texts: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text."""
        strings = texts.to_binary().view(pa.string())
        values = array("i")
        lengths = []
        for batch_slice in balanced_slices(texts.lengths, BYTES_PER_CALL):
            for ids in self._encode_strings(strings[batch_slice].to_pylist()):
                values.fromlist(ids)
                lengths.append(len(ids))
        return Ragged(np.asarray(values), lengths_to_offsets(lengths))

    @cached_property
    def bytes_lost_at_cut(self) -> int | None:
        """The number of bytes to drop when splitting at a space so that token ids are unchanged.

        0 if the space stays with the second part, 1 if the tokenizer prepends a space to every
        text, and None if the text cannot be split safely.
        """
        if self.splits_words:
            full_ids, prefix_ids, *suffixes = self._encode_strings(
                ["One, two", "One,", " two", "two"]
            )
            for dropped_bytes, suffix_ids in enumerate(suffixes):
                if prefix_ids + suffix_ids == full_ids:
                    return dropped_bytes
        return None


class SentencePieceEncoder(Encoder):
    """Encoder for any sentencepiece model."""

    def __init__(self, content: bytes):
        self._library = SentencePieceProcessor(model_proto=content)
        pieces = self._library.id_to_piece(list(range(self._library.vocab_size())))
        self.splits_words = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def _encode_strings(self, texts: list[str]) -> list[list[int]]:
        return self._library.encode(texts, num_threads=1)


class TokenizersEncoder(Encoder):
    """Encoder for any Hugging Face tokenizers model."""

    def __init__(self, content: bytes):
        # Disable parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        pre_tokenizer = self._library.pre_tokenizer
        self.splits_words = (
            pre_tokenizer is not None and len(pre_tokenizer.pre_tokenize_str("a b")) > 1
        )

    def _encode_strings(self, texts: list[str]) -> list[list[int]]:
        encodings = self._library.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _char_to_byte_map() -> dict[int, int]:
    """Map the code points of a byte-level vocabulary back to bytes.

    Visible bytes represent themselves; the others are assigned code points starting at U+0100.
    """
    placeholder_code_points = count(256)
    return {
        (
            byte
            if chr(byte).isprintable() and chr(byte) != " "
            else next(placeholder_code_points)
        ): byte
        for byte in range(256)
    }


class _SafeSplitPoints:
    """Finds positions where the byte-level pre-tokenizer always splits, regardless of context.

    These are before whitespace that ends a word (flag 1) and before punctuation that follows a
    letter (flag 2). Never splits before `reserved_chars`, which may be part of an added token.
    """

    def __init__(self, reserved_chars: str):
        def byte_mask(characters: str) -> np.ndarray:
            return np.isin(np.arange(256), list(characters.encode())).astype(np.uint8)

        after_flags = byte_mask(string.whitespace) + 2 * byte_mask(string.punctuation)
        self._before = bytes(~ENDS_WHITE_SPACE + 2 * byte_mask(string.ascii_letters))
        self._after = bytes(after_flags * (1 - byte_mask(reserved_chars)))

    def places(self, text: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points over the byte offsets 0 to `len(text)`, inclusive."""
        before_flags = np.frombuffer(text.tobytes().translate(self._before), np.uint8)
        after_flags = np.frombuffer(text.tobytes().translate(self._after), np.uint8)
        is_safe = np.zeros(len(text) + 1, bool)
        is_safe[1:-1] = before_flags[:-1] & after_flags[1:]
        return is_safe


class ByteBpeEncoder(TokenizersEncoder):
    """Byte-level BPE encoder that caches recent words and only tokenizes cache misses."""

    def __init__(self, content: bytes):
        super().__init__(content)
        vocabulary = self._library.get_vocab()
        added_tokens = self._library.get_added_tokens_decoder()
        char_to_byte = _char_to_byte_map()
        token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = (
                token.encode()
                if token_id in added_tokens
                else token.translate(char_to_byte).encode("latin-1")
            )
        self.spellings = Ragged.from_binary(pa.array(token_bytes, pa.binary()))
        self._cuts = _SafeSplitPoints(
            "".join(token.content for token in added_tokens.values())
        )
        self._words = pa.array([], pa.binary())
        self._word_ids = Ragged.from_binary(self._words, np.int32)
        self._reused = np.zeros(0, bool)

    def _forget_unused_words(self) -> None:
        reused_rows = np.flatnonzero(self._reused)
        self._words, self._word_ids = self._words.take(
            reused_rows
        ), self._word_ids.take(reused_rows)
        self._reused = np.zeros(len(reused_rows), bool)

    def _encode_words(self, words: Ragged) -> Ragged:
        """Encode words by concatenating them into longer texts, avoiding a library call per word."""
        is_text_start = ~self._cuts.places(words.values)[words.offsets]
        is_text_start[::WORDS_PER_TEXT] = True
        ids = super().encode(words.merge(np.flatnonzero(is_text_start))).values
        return Ragged(
            ids,
            np.searchsorted(
                lengths_to_offsets(self.spellings.lengths[ids]), words.offsets
            ),
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Cache any new words and return each word's row in `_word_ids`. Words must be distinct."""
        if self._words.nbytes > REMEMBERED_WORD_BYTES:
            self._forget_unused_words()
        # Build the hash table on the batch's words, since the batch is smaller than the cache.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_rows = np.full(len(words), -1)
        cache_rows[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = words.filter(cache_rows < 0)
        cache_rows[cache_rows < 0] = len(self._words) + np.arange(len(new_words))
        self._word_ids = self._word_ids.append(
            self._encode_words(Ragged.from_binary(new_words))
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._reused = np.pad(self._reused | (batch_indices >= 0), (0, len(new_words)))
        return cache_rows

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text."""
        if not self.splits_words:
            return super().encode(texts)
        is_word_start = self._cuts.places(texts.values)
        is_word_start[texts.offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = Ragged(texts.values, word_offsets).to_binary().dictionary_encode()
        cache_rows = self._remember(words.dictionary)[words.indices.to_numpy()]
        return self._word_ids.take(cache_rows).merge(
            np.searchsorted(word_offsets, texts.offsets)
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self.spellings))
        texts = self.spellings.take(ids.values[in_vocab]).merge(
            lengths_to_offsets(in_vocab)[ids.offsets]
        )
        strings = [
            text.decode(errors="replace") for text in texts.to_binary().to_pylist()
        ]
        return pa.array(strings, pa.string())


@lru_cache(maxsize=2)
def encoder_of(tokenizer: TokenizerFile) -> Encoder:
    """Return the encoder for a tokenizer file, cached per worker process."""
    if tokenizer.is_byte_bpe():
        return ByteBpeEncoder(tokenizer.content)
    encoder_cls = (
        TokenizersEncoder if tokenizer.name.endswith(".json") else SentencePieceEncoder
    )
    return encoder_cls(tokenizer.content)
