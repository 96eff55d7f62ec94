"""Small synthetic corpora and helpers for testing the operators."""

import os
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
}
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "n_words",
        "kept",
        "kept_text",
        "failure_bits",
        "fingerprint",
        "component_id",
        "score",
        "contaminated",
        "row",
    ),
    *(
        "host",
        "verdict",
        "key",
        "length",
        "offset",
        "place",
        "digest",
        "_id_key",
        "_fields",
        "_findings",
        "a.b",
    ),
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def token_ids(texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def make_documents_df(spark, texts, num_partitions=3):
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    ).repartition(num_partitions)


def _edge_case_documents():
    passage = random_text("passage", 60)
    long_text = random_text("long", 200_000)
    texts = [
        *(
            None,
            "",
            " \t\r\n\x0b\x0c",
            "one",
            "Two Words",
            "1234 ... ?!",
            "a\u00a0b\u2003c \x1c \x00 \U0001f600",
        ),
        *("日本語のテキスト。 続き", "say <|endoftext|> it's  done.\n\n  ok "),
        *("spam " * 300, "same line\n" * 40 + " \n \n"),
        *(
            random_text(1, 400),
            random_text(1, 400),
            random_text(1, 400).upper(),
            random_text(1, 400) + " tail",
        ),
        *(
            f"{random_text(2, 90)}\n{passage}",
            f"{passage}\t{random_text(3, 83)}",
            f" {random_text(4, 71)} {passage} {random_text(5, 99)}\n",
        ),
        *(
            f"{random_text(6, 35)} {random_text(7, 90)} {random_text(6, 35)}",
            f"{random_text(8, 34)} {random_text(9, 90)} {random_text(8, 34)}",
        ),
        *(
            f"{random_text(10, 70)} {random_text('item', 12).title()}, {random_text(11, 70)}",
            f"{random_text(12, 80)} Short-item!",
        ),
        *(
            random_text("item", 9),
            " | ".join(split_words(random_text(13, 90))),
            long_text,
            random_text(14, 3_000),
        ),
    ]
    rows = [
        (doc_id, text, ("en", "fr", None)[doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        (None, random_text(15, 120), "en"),
        (None, random_text(1, 400), None),
        (None, None, None),
        (-5, random_text(16, 60), "en"),
    ]
    rows += [(40, random_text(17, 120), "en")] * 2 + [
        (41, random_text(18, 120), "fr"),
        (41, f"{random_text(19, 77)} {passage}", "fr"),
    ]
    return [
        (doc_id, text, lang, lang and "web", text and len(text) or 0)
        for doc_id, text, lang in rows
    ]


def _edge_case_pages():
    body = f"<p>{random_text('page', 40)}</p>"
    warc_like_body = "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9
    urls = [
        *(
            None,
            "",
            "no scheme/en/",
            "http://EXAMPLE.Net/en/a?x#y",
            "https://a.example.net/EN/",
            "http://example.net",
        ),
        *(
            "http://notexample.net/en/",
            "http://x.example.com/de/1",
            "ftp://online-casino.org/fr/",
        ),
        "http://É.com#/de/",
        *(
            "http://example.net:80/en/",
            "a?b://c.net/d://e",
            "http://free-bets.example.com/\r\nWARC-Type: x",
            "://",
        ),
    ]
    bodies = [
        body,
        None,
        "",
        body,
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        warc_like_body,
        random_text("big", 300_000),
    ]
    rows = [
        (20 - index, url, bodies[index % len(bodies)]) for index, url in enumerate(urls)
    ]
    return [
        *rows,
        (None, "http://a.org/", body),
        (30, "http://b.org/", body * 2),
        (30, "http://b.org/", body * 2),
    ]


def edge_case_tables():
    return {
        "documents": _edge_case_documents(),
        "pages": _edge_case_pages(),
        "benchmark": [
            *(
                (10, random_text("item", 14)),
                (9, random_text("item", 10)),
                (9, random_text("item", 11)),
                (3, "short ITEM"),
            ),
            *(
                (4, None),
                (5, "?!"),
                (None, random_text(14, 10)),
                (6, "spam " * 12),
                (7, "one two"),
            ),
        ],
        "labels": [
            (11, 1),
            (11, 1),
            (12, 0),
            (13, None),
            (None, 1),
            (0, 0),
            (15, 0),
            (40, 1),
            (41, 0),
            (999, 1),
        ],
    }


def write_tables(output_dir, tables):
    """Write each table as Parquet, adding ``CONFLICTING_COLUMNS`` to test column name collisions."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in tables.get(name, [])], schema
        )
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
