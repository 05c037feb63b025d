"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1 values. An n-gram vector is the element-wise product of its
letter vectors, each rotated by its position (binding). A text's profile is the sum of its n-gram vectors (bundling),
and a language's prototype is the sum of its texts' profiles. Texts are classified by cosine similarity to the
prototypes. No n-gram table is stored, so the model stays small regardless of the corpus and its scripts.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.errors import BadInputError
from quotemill.llm.batches import split_batches, slice_by_size

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
# An n-gram is encoded by bit-packing its code points. Non-letters are treated as blanks and encoded as 0.
GRAM_LETTERS, POINT_BITS = 3, 21
# To bound memory, texts are processed in small batches of chunks and n-gram vectors are built one block at a time.
STRETCH_CHARS, STRETCHES_AT_ONCE = 1 << 17, 64
TEXTS_AT_ONCE = 1_000
CHARS_AT_ONCE = 2 << 20
GRAMS_AT_ONCE = 512


@dataclass(frozen=True)
class NgramVectorizer:
    """Encodes texts as hyperdimensional n-gram vectors. `dimensions` must be a multiple of 8."""

    dimensions: int = 2048
    seed: int = 0

    def bundle(
        self, texts: Sequence[str | None], groups: Sequence[int], n_groups: int
    ) -> np.ndarray:
        """Return one integer-valued profile per group, summed over its texts. Texts without letters are ignored."""
        chunks = [
            (group, text[start : start + STRETCH_CHARS + GRAM_LETTERS - 1].lower())
            for group, text in zip(groups, texts)
            for start in range(0, len(text or ""), STRETCH_CHARS)
        ]
        sizes = np.array(
            [max(len(text), STRETCH_CHARS // STRETCHES_AT_ONCE) for _, text in chunks],
            np.int64,
        )
        profiles = np.zeros((n_groups, self.dimensions))
        for batch in slice_by_size(sizes, CHARS_AT_ONCE):
            weighted_ngrams = [
                _extract_weighted_ngrams(chunks[batch][part])
                for part in slice_by_size(sizes[batch], STRETCH_CHARS)
            ]
            group_ids, codes, weights = map(np.concatenate, zip(*weighted_ngrams))
            ngrams = pa.array(codes).dictionary_encode()
            blocks, columns = np.divmod(ngrams.indices.to_numpy(), GRAMS_AT_ONCE)
            entries_by_block = np.split(
                np.argsort(blocks, kind="stable"), np.cumsum(np.bincount(blocks))
            )[:-1]
            for block, entries in enumerate(entries_by_block):
                vectors = self._bound(
                    ngrams.dictionary.slice(
                        block * GRAMS_AT_ONCE, GRAMS_AT_ONCE
                    ).to_numpy()
                )
                flat_indices = group_ids[entries] * len(vectors) + columns[entries]
                matrix = np.bincount(
                    flat_indices, weights[entries], n_groups * len(vectors)
                ).reshape(n_groups, -1)
                has_ngrams = matrix.any(axis=1)
                profiles[has_ngrams] += matrix[has_ngrams].astype(np.float32) @ vectors
        return profiles

    def letter_bits(self, code_point: int) -> np.ndarray:
        """Return a letter's vector as packed bits, where a set bit represents -1."""
        return np.frombuffer(
            hashlib.shake_128(f"{self.seed}:{code_point}".encode()).digest(
                self.dimensions // 8
            ),
            np.uint8,
        )

    def _bound(self, codes: np.ndarray) -> np.ndarray:
        """Return the vector for each n-gram code. XOR on the packed bits is equivalent to multiplying the signs."""
        bits = np.zeros((len(codes), self.dimensions // 8), np.uint8)
        for shift in range(GRAM_LETTERS):
            code_points, inverse = np.unique(
                (codes >> shift * POINT_BITS) % (1 << POINT_BITS), return_inverse=True
            )
            bits ^= np.roll(
                [
                    self.letter_bits(code_point or ord(" "))
                    for code_point in code_points
                ],
                shift,
                axis=1,
            )[inverse]
        return (1 - 2 * np.unpackbits(bits, axis=1).view(np.int8)).astype(np.float32)


def _extract_weighted_ngrams(
    chunks: Sequence[tuple[int, str]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the group, code and weight of each chunk's distinct n-grams, excluding the all-blank n-gram.

    The weight is the rounded square root of the count, so a repeated line or word does not dominate the profile.
    """
    padding = GRAM_LETTERS - 1
    padded = [text.center(len(text) + 2 * padding) for _, text in chunks]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    alphabet = np.flatnonzero(np.bincount(code_points))
    letter_lookup = np.zeros(alphabet[-1] + 1, np.int64)
    letter_lookup[alphabet] = [
        code_point if chr(code_point).isalpha() else 0 for code_point in alphabet
    ]
    letters = letter_lookup[code_points]
    codes = letters[:-padding]
    for offset in range(1, GRAM_LETTERS):
        codes = (codes << POINT_BITS) | letters[offset : offset + len(codes)]

    ngrams = pa.array(codes).dictionary_encode()
    unique_codes = ngrams.dictionary.to_numpy()
    row_starts = np.repeat(
        np.arange(len(padded)) * len(unique_codes), [len(text) for text in padded]
    )[:-padding]
    counts = np.bincount((row_starts + ngrams.indices.to_numpy())[codes > 0])
    flat_indices = np.flatnonzero(counts)
    rows, columns = np.divmod(flat_indices, len(unique_codes))
    return (
        np.array([group for group, _ in chunks])[rows],
        unique_codes[columns],
        np.rint(np.sqrt(counts[flat_indices])),
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier: languages in alphabetical order, each with an L2-normalized prototype row."""

    space: NgramVectorizer
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the full text's predicted `lang` and its `score`, the cosine similarity clipped to [0, 1].

        Null texts and texts without letters are UNDETERMINED with score 0, as are all texts if the model is empty.
        Ties are broken alphabetically.
        """

        @F.arrow_udf("struct<lang: string, score: double>")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in split_batches(batches):
                for start in range(0, len(texts), TEXTS_AT_ONCE):
                    yield self._nearest(texts.slice(start, TEXTS_AT_ONCE).to_pylist())

        return predict_language(text)

    def _nearest(self, texts: list[str | None]) -> pa.StructArray:
        profiles = self.space.bundle(texts, range(len(texts)), len(texts))
        norms = np.linalg.norm(profiles, axis=1)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            nonzero = norms > 0
            similarities = (
                np.einsum("td,ld->tl", profiles[nonzero], self.prototypes)
                / norms[nonzero, None]
            )
            predictions[nonzero] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[nonzero] = similarities.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), pa.array(scores)], ["lang", "score"]
        )


def fit_language_model(
    docs: DataFrame, vectorizer: NgramVectorizer = NgramVectorizer()
) -> LanguageModel:
    """Fit one prototype per `lang` from the full `text` of each labelled row; other columns are ignored.

    Rows with nulls or without letters are skipped, and duplicates count each time. Only partial sums are shuffled,
    so a dominant language does not cause skew. Raises BadInputError for more than MAX_LANGUAGES languages.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, column="text"):
            langs = batch["lang"].dictionary_encode()
            sums = vectorizer.bundle(
                batch["text"].to_pylist(),
                langs.indices.to_pylist(),
                len(langs.dictionary),
            )
            yield pa.record_batch(
                {"lang": langs.dictionary, "profile": list(sums.astype(np.int64))}
            )

    labelled = docs.select(F.col("lang").cast("string"), "text").dropna()
    partial_sums = labelled.mapInArrow(
        compute_partial_sums, "lang string, profile array<long>"
    )
    sums = (
        partial_sums.select("lang", F.posexplode("profile"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
    )
    table = (
        sums.orderBy("lang", "pos")
        .limit(MAX_LANGUAGES * vectorizer.dimensions + 1)
        .toArrow()
    )
    if len(table) > MAX_LANGUAGES * vectorizer.dimensions:
        raise BadInputError(f"The column lang has more than {MAX_LANGUAGES} values.")
    prototypes = (
        table["value"].to_numpy().astype(float).reshape(-1, vectorizer.dimensions)
    )
    norms = np.linalg.norm(prototypes, axis=1)
    nonzero_rows = np.flatnonzero(norms)
    languages = tuple(
        table["lang"].take(nonzero_rows * vectorizer.dimensions).to_pylist()
    )
    return LanguageModel(
        vectorizer, languages, prototypes[nonzero_rows] / norms[nonzero_rows, None]
    )
