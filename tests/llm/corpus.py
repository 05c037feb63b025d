"""Small test corpora. All texts, words, URLs and credentials in these tests are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCS_SCHEMA = "doc_id long, text string"

# Syllables for generating text in three synthetic languages.
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at st ing".split(),
    "de": "sch ein ung ch ge keit ü ver au tz ie ber".split(),
    "ru": "ов на ст то пр ли ко ен ра ый ость".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "a",
    "Two WORDS",
    "12345 !!! ---",
    "İstanbul ΟΔΟΣ Straße ǅ J\u030c e\u0301 \u0301x \u212b \ufb01",
    "no\u00a0break\u2003em\u0085next\x1fsep\x00nul",
    "漢字のテキスト 😀👍🏽 한국어 \U00020000",
    "it's IT'S don't 'tis a'b x!'s y.'",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>. end.<|endoftext|>",
    "again " * 50,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key size blob copy seen secrets host path rule verdict tokens token ids word position start group score "
    "fingerprint component_id node stays shard slot bucket task n before family count leaf rank query_id"
).split()


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


LONG_TEXT = generate_text(-1, 300_000)


def make_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, DOCS_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )
