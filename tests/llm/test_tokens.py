import os
import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kinloom.llm import packing, queries, token_files
from kinloom.llm.tokens import Encoding
from tests.llm import brute_force
from tests.llm.support import make_documents_df, random_text, token_ids
from tests.support import assert_rows_equal, collect_rows, table

FRAGMENTS = [
    *" \n\t\r.,'1aZé日\x1c\x85\u00a0\u1680\u2003\u3000\U0001f600",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(spark, file):
    encoding = Encoding(os.path.join(os.environ["TOKENIZER_DIR"], file), end_id=7)
    encode = encoding.encoder(spark)
    tokenizer = encoding.load()

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def assert_encodings_match(texts):
        ids, offsets = encode([text.encode() for text in texts])
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_encodings_match()


def test_token_files_store_all_documents_in_id_order(spark, corpus):
    docs = table(corpus, "documents")
    stored = sorted(
        collect_rows(queries.stored_tokens(spark, corpus)), key=lambda row: row["start"]
    )
    starts = [row.pop("start") for row in stored]
    assert (
        starts == list(accumulate((row["n_tokens"] for row in stored), initial=0))[:-1]
    )
    sort_keys = [(row["doc_id"] is None, row["doc_id"]) for row in stored]
    assert sort_keys == sorted(sort_keys)
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_crc32": brute_force.checksum(ids),
        }
        for doc, ids in zip(docs, token_ids(doc["text"] for doc in docs))
    ]
    assert_rows_equal(stored, expected)


@pytest.mark.parametrize(("end_id", "token_type"), [(0, "<u2"), (70_000, "<u4")])
def test_shards_are_readable_with_numpy_memmap(spark, tmp_path, end_id, token_type):
    texts = [random_text(seed, seed) for seed in range(40)]
    expected = [[*ids[:-1], end_id] for ids in token_ids(texts)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    manifest_df = token_files.write_token_files(
        make_documents_df(session, texts), str(tmp_path), Encoding(end_id=end_id)
    )
    manifest = collect_rows(manifest_df.orderBy("shard"))
    all_tokens = []
    assert len(manifest) > 1
    for entry in manifest:
        assert (entry["base"], entry["token_type"]) == (len(all_tokens), token_type)
        all_tokens += np.memmap(
            tmp_path / f"{entry['name']}.bin", token_type, "r"
        ).tolist()
        shard = token_files.Shard.open(str(tmp_path), entry["name"], token_type)
        assert [ids.tolist() for ids in shard] == [
            expected[doc_id] for doc_id in shard.doc_ids
        ]
        assert (
            np.fromfile(tmp_path / f"{entry['name']}.idx", "<u8")[-1]
            == entry["n_tokens"]
        )
    assert all_tokens == [token for ids in expected for token in ids]


def test_ignores_orphaned_task_files_and_refuses_to_overwrite_corpus(spark, tmp_path):
    (tmp_path / "shard-000000-lostattempt.bin").write_bytes(b"\1\0\2")
    token_files.write_token_files(make_documents_df(spark, ["a b", "c"]), str(tmp_path))
    assert token_files.read_token_files(spark, str(tmp_path)).count() == 2
    with pytest.raises(FileExistsError):
        token_files.write_token_files(make_documents_df(spark, ["d"]), str(tmp_path))


def test_packing_includes_all_document_pieces(spark, corpus):
    packed = collect_rows(queries.packed_pieces(spark, corpus))
    expected = list(brute_force.chunk_documents(table(corpus, "documents")))
    baseline_count = brute_force.best_fit_decreasing(
        [piece["length"] for piece in expected], 2048
    )
    assert brute_force.sequence_count(packed, 2048) <= baseline_count + 1
    actual = [
        {name: row[name] for name in row if name not in ("sequence_id", "offset")}
        for row in packed
    ]
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize(
    "lengths",
    [
        [1] * 5_000,
        [65] * 300 + [1] * 40,
        random.Random(1).choices(range(1, 129), k=3_000),
        random.Random(2).choices(range(31, 69), k=3_000),
    ],
    ids=["all tiny", "just over half", "uniform", "around a third"],
)
def test_best_fit_sequence_count_is_within_tolerance_of_sequential_baseline(
    spark, lengths
):
    packed = collect_rows(
        packing.pack_best_fit(
            spark.createDataFrame([(n,) for n in lengths], "length bigint"),
            capacity=128,
        )
    )
    assert sorted(row["length"] for row in packed) == sorted(lengths)
    assert brute_force.sequence_count(
        packed, 128
    ) <= 1.002 * brute_force.best_fit_decreasing(lengths, 128)


def test_range_partitioning_skewed_lengths_preserves_placements(spark, monkeypatch):
    lengths = random.Random(3).choices([70, 29, 20], [3, 4, 1], k=400)
    pieces_df = spark.createDataFrame(
        list(enumerate(lengths)), "number int, length int"
    )
    baseline = collect_rows(packing.pack_best_fit(pieces_df, capacity=128))
    assert brute_force.sequence_count(baseline, 128) == brute_force.best_fit_decreasing(
        lengths, 128
    )
    monkeypatch.setattr(packing, "MIN_ROWS_PER_RANGE", 1)
    assert_rows_equal(packing.pack_best_fit(pieces_df, capacity=128), baseline)


def test_best_fit_picks_tightest_gap_and_leaves_invalid_lengths_unassigned(spark):
    lengths = (6, 7, 9, 3, None, 0, 11)
    pieces_df = spark.createDataFrame(
        [(n, "mine", "old") for n in lengths], "length int, key string, offset string"
    )
    by_length = {
        row["length"]: row
        for row in collect_rows(packing.pack_best_fit(pieces_df, capacity=10))
    }
    assert (
        by_length[3]["sequence_id"],
        by_length[3]["offset"],
        by_length[3]["key"],
    ) == (by_length[7]["sequence_id"], 7, "mine")
    assert [by_length[length]["sequence_id"] for length in (None, 0, 11)] == [None] * 3


def test_documents_can_be_rebuilt_from_assembled_sequences(spark):
    texts = [random_text(seed, 3 * seed) for seed in range(12)]
    packed_df = packing.pack_best_fit(
        packing.split_into_pieces(make_documents_df(spark, texts), capacity=16),
        capacity=16,
    )
    pieces = []
    for sequence in collect_rows(
        packing.assemble_sequences(packed_df).filter(F.length("ids") <= 4 * 16)
    ):
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        pieces += [
            (p["doc_id"], p["start"], ids[p["offset"] :][: p["length"]])
            for p in sequence["pieces"]
        ]
    assert [token for *_, ids in sorted(pieces) for token in ids] == [
        token for ids in token_ids(texts) for token in ids
    ]
