"""Small made-up texts for the training-data tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "nu", "ré", "ß", "日", "to") for b in ("ra", "sen", "tik", "vo", "wü", "x", "ya", "本")]


def prose(rng: random.Random, words: int) -> str:
    return "".join(rng.choice(VOCABULARY) + rng.choice([" ", " ", " ", ", ", "\n", "  "]) for _ in range(words))


def texts_with_repeats(seed: int, n: int = 40) -> list[str | None]:
    """Texts of which many share passages, some repeat themselves, and some are odd."""
    rng = random.Random(seed)
    passages = [prose(rng, k) for k in (15, 25, 40, 60, 90)]
    out: list[str | None] = [None, "", " ", "one", "z" * 450, "ab" * 300, passages[2], passages[2], passages[4] * 3]
    while len(out) < n:
        parts = [rng.choice(passages) if rng.random() < 0.4 else prose(rng, rng.randrange(1, 60)) for _ in range(rng.randrange(1, 6))]
        cut = rng.randrange(0, 30)
        out.append("".join(parts)[cut:])
    rng.shuffle(out)
    return out


def documents(spark, texts, ids=None):
    """A documents table of ``texts``, numbered from 0 unless ``ids`` are given."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", None if k % 5 == 0 else f"s{k % 3}", None if t is None else len(t)) for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)


#: Names that an operator might use itself, as columns of its input.
CLASHING = ("id", "place", "_place", "_place_in_group", "_text", "_words", "_id", "_source", "_copies", "_cut", "row", "key", "class", "shard", "body", "order", "size", "node")


def with_clashing_columns(docs):
    from pyspark.sql import functions as F

    return docs.select("*", *[F.concat(F.lit(f"own {c} "), F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))).alias(c) for c in CLASHING])


def by_id(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)
