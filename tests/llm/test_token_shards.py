import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import make_edge_case_rows, documents, prose
from tests.support import local_path
from tidelog.folders import Folder
from tidelog.llm import encoding, plans
from tidelog.llm.encoding import Encoder, resolve_tokenizer_path
from tidelog.llm.token_shards import TokenShards
from tidelog.llm.wavelet import BLOCK_BITS, Shard, serialize_shard
from tidelog.session import create_local_dataframe

TOKENIZER_PATH = resolve_tokenizer_path(plans.BYTE_PAIR_FILE)
TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))
ENCODER = Encoder(TOKENIZER_PATH)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'sé漢1.,\x00",
    *("  ", "\n\n", "ll", "the", "<|endoftext|>"),
]


def ids_of(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


def make_shard(tokens: np.ndarray) -> bytes:
    return serialize_shard(pa.array([7]), np.array([len(tokens)]), tokens)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    token_ids, offsets = ENCODER.encode(pa.array(texts, pa.string()))
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [ids_of(text)[:-1] for text in texts]


def test_cache_eviction_preserves_encoding_for_each_tokenizer(monkeypatch):
    monkeypatch.setattr(encoding, "MEMO_BYTES", 1000)
    for path in (TOKENIZER_PATH, resolve_tokenizer_path("word_bpe_49k.json")):
        encoder = Encoder(path)
        reference_tokenizer = Tokenizer.from_file(str(path))
        for text in map(prose, (1, 2, 1)):
            assert (
                encoder.encode(pa.array([text]))[0].tolist()
                == reference_tokenizer.encode(text).ids
            )


@pytest.mark.parametrize(
    ("length", "distinct"),
    [(1, 1), (9, 2), (5000, 256), (BLOCK_BITS, 257), (3 * BLOCK_BITS + 5, 100_000)],
)
def test_wavelet_matrix_queries_match_numpy(length, distinct):
    rng = np.random.default_rng(length)
    tokens = rng.integers(distinct, size=length).astype("u4")
    tokens[::3] = 0
    shard = Shard(pa.BufferReader(make_shard(tokens)))
    assert np.array_equal(shard.tokens(), tokens)
    positions = np.append(rng.integers(length, size=50), [0, length - 1])
    assert np.array_equal(shard.access(positions), tokens[positions])
    for token in (0, int(tokens[-1]), int(tokens.max()), distinct + 1):
        assert shard.count(token) == np.sum(tokens == token)
        assert np.array_equal(shard.positions(token), np.flatnonzero(tokens == token))


def test_detects_shard_corruption():
    # The last byte is corrupted on purpose.
    shard_bytes = make_shard(np.arange(1000))
    with pytest.raises(zstandard.ZstdError):
        Shard(pa.BufferReader(shard_bytes[:-1] + bytes([shard_bytes[-1] ^ 1]))).tokens()


def test_sample_round_trips_through_shard_files(spark, sample_dir):
    texts = dict(
        sorted(
            plans.read_documents(spark, sample_dir).select("doc_id", "text").collect()
        )
    )
    encoded = list(map(ids_of, texts.values()))
    start_offsets = accumulate(map(len, encoded), initial=0)
    assert collect_sorted_rows(plans.token_shard_checksums(spark, sample_dir)) == [
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc_id, start, token_ids in zip(texts, start_offsets, encoded)
    ]


def test_edge_case_rows_round_trip_in_doc_id_order(spark, awkward, tmp_path):
    shards = TokenShards.write(
        awkward, Folder(spark, f"{tmp_path}/two words"), Encoder(TOKENIZER_PATH), 2
    )
    stored_rows = shards.documents().orderBy("start").collect()
    actual = [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist()))
        for row in stored_rows
    ]
    assert_rows_equal(
        actual, [(row[0], tuple(ids_of(row[1]))) for row in make_edge_case_rows()]
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        1,
        1,
        1,
        1,
        *range(10, 21),
    ]
    assert [row.start for row in stored_rows[1:]] == [
        row.start + row.n_tokens for row in stored_rows[:-1]
    ]


def test_lookups_span_shards_and_ignore_orphan_files(spark, work):
    texts = [prose(seed) for seed in range(40)]
    shards = TokenShards.write(
        documents(spark, texts), work, Encoder(TOKENIZER_PATH), 2, shard_tokens=2000
    )
    (local_path(work) / "shard-0000000-00000-lost.wvm").write_bytes(b"half written")
    assert shards.manifest().count() > 5

    encoded = enumerate(map(ids_of, texts))
    locations = [
        (token, doc_id, offset)
        for doc_id, token_ids in encoded
        for offset, token in enumerate(token_ids)
    ]
    occurrences = [
        (token, pos, *doc_location)
        for pos, (token, *doc_location) in enumerate(locations)
        if token in (2, 13)
    ]
    assert collect_sorted_rows(shards.occurrences([2, 13, 50_000])) == sorted(
        occurrences
    )
    assert collect_sorted_rows(shards.counts([2, 13, 50_000])) == [
        (2, 40),
        (13, len(occurrences) - 40),
        (50_000, 0),
    ]
    valid_positions = [*range(0, len(locations), 97), len(locations) - 1]
    positions_df = create_local_dataframe(
        spark, zip([*valid_positions, 0, -1, None, len(locations)]), "position long"
    )
    assert collect_sorted_rows(shards.tokens_at(positions_df)) == [
        (pos, locations[pos][0]) for pos in sorted(set(valid_positions))
    ]


def test_write_accepts_empty_corpus_and_rejects_overwrite(no_documents, work):
    assert (
        TokenShards.write(no_documents, work, Encoder(TOKENIZER_PATH), 2)
        .documents()
        .count()
        == 0
    )
    with pytest.raises(FileExistsError):
        TokenShards.write(no_documents, work, Encoder(TOKENIZER_PATH), 2)
