"""Small corpora with the rows that break careless code. All texts are made up for the tests."""

import random
import re

import pyarrow as pa
from hypothesis import settings
from pyspark.sql import functions as F

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=60
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "It's  they'll\n\nWe'VE\r\n x y \x1c z\x85 　 漢字😀 ",
    "ΟΔΟΣ İx é ́ naïve, ÉTÉ!! 12,345.6",
    "a<|endoftext|>b <|endoftext|> <|startoftext|>.<|ENDOFTEXT|>",
    "nul\0inside",
    "a" * 3000 + " " + "thereare" * 400,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "row serial size stream address bucket row_key place lot score rank shard block list a.b`c".split()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, length, vocabulary=10**6):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("kept") for name in CONFLICTING_COLUMNS})


def documents(spark, texts, ids=None, **columns):
    """Create a documents DataFrame that includes `CONFLICTING_COLUMNS`. IDs are sequential unless `ids` is given."""
    ids = range(len(texts)) if ids is None else ids
    string_columns = {
        name: pa.array(values, pa.string())
        for name, values in dict(text=texts, **columns).items()
    }
    return with_conflicting_columns(
        spark.createDataFrame(
            pa.table({"doc_id": pa.array(ids, pa.int64()), **string_columns})
        )
    )


def with_edge_case_rows(texts):
    """Return (ids, texts) extended with the edge-case texts, a duplicate row, a duplicate ID and two null IDs."""
    texts = [*texts, *EDGE_CASE_TEXTS]
    return [*range(len(texts)), 0, 1, None, None], [
        *texts,
        texts[0],
        "another text",
        "without an id",
        texts[1],
    ]
