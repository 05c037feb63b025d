"""Column expressions shared by several operators. All of them run in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
N_FOLDS = 5


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it inside a lambda."""
    return F.transform(F.array(value), func)[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def shingle_hashes(text: Column, shingle_words: int) -> Column:
    """Return the XXH64 hash (seed 42) of each space-joined shingle of `shingle_words` words, keeping order and duplicates.

    A text with fewer words yields a single shingle, and a text without words yields none.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return F.xxhash64(
                F.concat_ws(
                    " ",
                    *[F.get(words, start + offset) for offset in range(shingle_words)]
                )
            )

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        return F.when(
            F.size(words) > 0, F.transform(starts, hash_shingle_at)
        ).otherwise(F.array())

    return bind_once(
        F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0), hash_shingles
    )


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set excluded from all training, or null if its id is null."""
    return F.crc32(F.col(doc_id).cast("string")) % N_FOLDS == 0
