"""Load a word-level BPE vocabulary from a `tokenizers` JSON file and split text into independently encoded words."""

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import attrgetter
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quotemill.errors import BadInputError
from quotemill.llm.batches import (
    build_list_array,
    join_by_indices,
    dictionary_encode_words,
    split_batches,
    unpack_binary,
)

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
# Token ids are packed into binary values as little-endian uint32, the format that trainers memory-map.
ID_TYPE, ID_BYTES = "<u4", 4

# Latin or Cyrillic letters plus trailing punctuation, unaffected by Unicode composition or special tokens.
PLAIN_CHUNK_PATTERN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿА-я]+)(?P<marks>[!-&(-/:;?]*)$"
NON_ASCII_LETTERS = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿабвгдежзийклмнопрстуфхцчшщъыьэюя"
PROBE_TEXT = "The  QUICK, Éclair's\tend.\nДа!? 12x (a) <|endoftext|> "
WORDS_PER_CALL = 10_000
# Each task caches the token ids of the first words it sees, which include the most frequent ones.
TEXT_BYTES_AT_ONCE = 2 << 20
REMEMBERED_BYTES = 6 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer that lowercases and drops whitespace, so a word's token ids are context-independent."""

    definition: str

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load the tokenizer at `path`, defaulting to DEFAULT_TOKENIZER_FILE under $TOKENIZER_DIR.

        Raises BadInputError if the tokenizer does not encode each word independently.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        config = json.loads(Path(path).read_text(encoding="utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        vocabulary = cls(json.dumps(config))
        words, word_indices = split_words(pa.array([PROBE_TEXT]))
        per_word_ids = unpack_binary(
            join_by_indices(vocabulary.word_encoder()(words), word_indices, b""),
            ID_TYPE,
        )[1].tolist()
        full_text_ids = (
            Tokenizer.from_str(vocabulary.definition)
            .encode(PROBE_TEXT, add_special_tokens=False)
            .ids
        )
        if config.get("decoder") or per_word_ids != full_text_ids:
            raise BadInputError(
                f"{path} is not a lower-casing, word-level BPE vocabulary."
            )
        return vocabulary

    def pieces(self) -> pa.Table:
        """Return the vocabulary as a table of `id` and `piece`, including special tokens."""
        token_to_id = Tokenizer.from_str(self.definition).get_vocab(
            with_added_tokens=True
        )
        return pa.table(
            {
                "id": pa.array(token_to_id.values(), pa.uint32()),
                "piece": list(token_to_id),
            }
        ).sort_by("id")

    def word_encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes words as packed token ids. Create one per task, since loading is slow."""
        # Each Spark task gets a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        bpe_tokenize = tokenizer.model.tokenize
        get_id = attrgetter("id")
        letter_encodings = _get_letter_encodings(tokenizer)
        has_added_words = any(
            token.content.isalpha()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        plain_word_pattern = f"^[{''.join(map(chr, letter_encodings))}]+$"

        def encode_batch(words: pa.Array) -> pa.Array:
            ids, offsets = [], [0]
            for word, is_plain in zip(
                words.to_pylist(),
                pc.match_substring_regex(words, plain_word_pattern).to_pylist(),
            ):
                # Fast path: normalization and pre-tokenization would only remap letters, and cost more than BPE itself.
                if is_plain and not has_added_words:
                    ids += map(
                        get_id,
                        bpe_tokenize(
                            word if word.isascii() else word.translate(letter_encodings)
                        ),
                    )
                else:
                    ids += tokenizer.encode(word, add_special_tokens=False).ids
                offsets.append(len(ids))
            return _pack_token_ids(ids, offsets)

        def encode(words: pa.Array) -> pa.Array:
            starts = range(0, max(len(words), 1), WORDS_PER_CALL)
            return pa.concat_arrays(
                [encode_batch(words.slice(start, WORDS_PER_CALL)) for start in starts]
            )

        return encode

    def ids(self, text: Column | str) -> Column:
        """Encode text as packed token ids without a shuffle. Each task encodes the distinct words in its batches."""

        @F.arrow_udf("binary")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.word_encoder()
            cached_words = pa.array([], pa.string())
            cached_ids = pa.array([], pa.binary())
            for texts in split_batches(batches, TEXT_BYTES_AT_ONCE):
                words, word_indices = split_words(texts)
                cache_indices = pc.index_in(words, cached_words)
                new_words = words.filter(cache_indices.is_null())
                new_ids = encode(new_words)
                yield join_by_indices(
                    pc.replace_with_mask(
                        cached_ids.take(cache_indices), cache_indices.is_null(), new_ids
                    ),
                    word_indices,
                    b"",
                )
                if cached_words.nbytes + cached_ids.nbytes < REMEMBERED_BYTES:
                    cached_words = pa.concat_arrays([cached_words, new_words])
                    cached_ids = pa.concat_arrays([cached_ids, new_ids])

        return encode_texts(text)


def split_words(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Apply `dictionary_encode_words`, splitting only at token boundaries. Non-plain chunks are left intact."""
    return dictionary_encode_words(texts, _split_trailing_punctuation)


def unpack_token_ids(packed_ids: Column | str) -> Column:
    """Unpack binary token ids into an array of longs. Null becomes an empty array."""

    @F.arrow_udf("array<long>")
    def unpack(values: pa.Array) -> pa.Array:
        offsets, token_ids = unpack_binary(values, ID_TYPE)
        return build_list_array(offsets, token_ids.astype(np.int64))

    return unpack(packed_ids)


def _split_trailing_punctuation(chunks: pa.Array) -> pa.ListArray:
    letters, punctuation = pc.extract_regex(chunks, PLAIN_CHUNK_PATTERN).flatten()
    parts = pa.concat_arrays(
        [pc.coalesce(pc.utf8_lower(letters), chunks), punctuation.fill_null("")]
    )
    interleaved_indices = np.arange(len(parts)).reshape(2, len(chunks)).T.ravel()
    return build_list_array(
        np.arange(0, len(parts) + 1, 2), parts.take(interleaved_indices)
    )


def _get_letter_encodings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map lowercase letters to their BPE symbols. Non-ASCII letters are included only for byte-level tokenizers."""
    byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
    letters = ascii_lowercase + NON_ASCII_LETTERS
    letter_encodings = {
        ord(letter): byte_level.pre_tokenize_str(letter)[0][0] for letter in letters
    }
    bpe_ids = [
        token.id
        for token in tokenizer.model.tokenize(letters.translate(letter_encodings))
    ]
    if bpe_ids == tokenizer.encode(letters, add_special_tokens=False).ids:
        return letter_encodings
    return {ord(letter): letter for letter in ascii_lowercase}


def _pack_token_ids(ids: list[int], offsets: list[int]) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.array(offsets, np.int32) * ID_BYTES),
        pa.py_buffer(np.array(ids, ID_TYPE)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
