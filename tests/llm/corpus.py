"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

WORDS = [
    f"{prefix}{suffix}"
    for prefix in ("ka", "Mo", "té", "zu", "RI", "ß")
    for suffix in ("n", "la", "ro.", "p,", "7", "语")
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  Words",
    "ÀB àb ÀB àb İI J̌ 😀 \x00 end.",
    "it's <|endoftext|> 12.5,a.b... x",
    "y" * 3000,
    " ".join(WORDS * 1200),
]


def prose(seed, words=60):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def documents(spark, texts, ids=None, partitions=3, **extra_columns):
    """Build a documents DataFrame with extra columns whose names collide with those the operators use."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    internal_names = "score shard key row count word fingerprint kept digest leaf found text_hash draw turn toxic".split()
    colliding_columns = {
        name: pa.array(["x"] * len(texts), pa.string()) for name in internal_names
    }
    columns = {"doc_id": ids, "text": pa.array(texts, pa.string())} | colliding_columns
    columns |= {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def split_ascii_words(text):
    return (text or "").encode().lower().split()
