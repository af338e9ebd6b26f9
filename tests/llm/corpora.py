"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import expr

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "Two words",
    "  spaces   inside  and around ",
    " " * 37 + "far in",
    "line\r\nbreaks\n\n \nand\ttabs\n",
    "no break   em space  x \u0085y 　z \x1cw",
    "İstanbul STRASSE Straße ÄÖÜ",
    "日本語のテキストには空白がない 🙂👩‍👩‍👧 \U0010ffff",
    "nul\x00byte � ﻿",
    "mark▁inside ▁ ▁▁ ▁lead",
    "<s> </s> <unk> <0x41> a  <|endoftext|> b<|endoftext|> c\n <|endoftext|>",
    "it's 'll  's 12345 6.78 !!! ...",
    "a" * 700,
    "ab " * 400,
]
_SYLLABLES = "ka lo mi ren tu sha vor qui él ün da po".split()
_STOP_WORDS = "the of and to in is that".split()


def words_in(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, words):
    """Generate synthetic text with a realistic frequency of stop words and line breaks."""
    rng = random.Random(seed)
    parts = []
    for _ in range(words):
        pseudoword = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.3 else pseudoword
        parts += [word, rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 2, 1])[0]]
    return "".join(parts[:-1]) + "."


def junk(seed, words):
    """Generate low-quality text with excess symbols, all caps or a single repeated word."""
    parts = prose(seed, words).split()
    variants = [
        [f"{w}###" for w in parts],
        [f"{w.upper()}!!" for w in parts],
        parts[:1] * words,
    ]
    return " ".join(variants[seed % 3])


def overlapping_rows():
    """Return (ID, text) rows for deduplication tests.

    Covers duplicate texts, shared passages, edge-case texts, tied and null IDs, and duplicate rows.
    """
    passage = prose("passage", 70)
    original = prose("original", 300)
    texts = [prose(seed, 20 + 7 * seed) for seed in range(12)]
    texts += [
        f"{prose(seed, seed % 9)} {passage}\n{prose(-seed, 60)}"
        for seed in range(20, 50)
    ]
    texts += [original, original, original.replace(" ", "\t ")]
    texts += [original.replace(" of ", " off ", 2)]
    texts += [
        original[:900],
        original[400:],
        f"{prose('twice', 80)} {prose('twice', 80)}",
    ]
    texts += EDGE_CASE_TEXTS * 2
    ids = random.Random(0).sample(range(-20, 400), len(texts))
    tied = prose("tied", 90)
    null_id_text = prose("nameless", 90)
    return [
        *zip(ids, texts),
        *[
            (500, tied),
            (500, tied),
            (500, f"{tied} more"),
            (500, original),
            (2**62, tied),
        ],
        *[(None, original), (None, null_id_text), (None, None), (501, null_id_text)],
    ]


def make_document_table(rows):
    """Build an Arrow table of documents from (ID, text) or (ID, text, source) tuples."""
    return pa.Table.from_pylist(
        [
            dict(
                zip(("doc_id", "text", "source"), row),
                n_chars=row[1] and len(row[1]) or 0,
            )
            for row in rows
        ],
        DOCUMENT_SCHEMA,
    )


def documents(spark, rows, partitions=3):
    return spark.createDataFrame(make_document_table(rows)).repartition(partitions)


def with_conflicting_columns(docs):
    """Add map columns, which cannot be compared or hashed, with names the operators also use."""
    names = (
        "row row_key origin spans cut counts kept score Size draw copies epoch node other component"
        " n_words n_removed token_ids encoded license matches identifiers vector digest vote a.b"
    )
    return docs.select(
        "*", *(expr(f"map('own', '{n}')").alias(n) for n in names.split())
    )


def write_corpus(corpus_dir, rows=(), labels=(), embeddings=()):
    label_schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    embedding_schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    )
    pq.write_table(make_document_table(rows), corpus_dir / "documents.parquet")
    for name, schema, data in ("labels", label_schema, labels), (
        "embeddings",
        embedding_schema,
        embeddings,
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in data], schema
        )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)
