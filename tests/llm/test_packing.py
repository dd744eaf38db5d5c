"""Tests for tokenization and both sequence packing strategies."""

import bisect
import random
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    with_conflicting_columns,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_multiset, create_df, get_physical_plan
from tillwind.llm import queries, token_shards
from tillwind.llm.packing import pack_pieces
from tillwind.llm.tokens import Encoder, tokenizer_path


@pytest.fixture(scope="module")
def encoded() -> list[tuple]:
    """Return document rows with reference token ids taken directly from the tokenizer."""
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))
    texts = [
        generate_text(rng, int(rng.lognormvariate(4.5, 1)), "south") for _ in range(300)
    ]
    rows = [
        *enumerate(texts + [" a" * n for n in (1022, 1023, 1024, 2047)]),
        *make_edge_case_rows(),
    ]
    return [(i, text, [*tokenizer.encode(text or "").ids, 2]) for i, text in rows]


def _best_fit_remaining_capacities(lengths: list[int], capacity: int) -> list[int]:
    remaining = []
    for length in sorted(lengths, reverse=True):
        pos = bisect.bisect_left(remaining, length)
        bisect.insort(
            remaining,
            (remaining.pop(pos) if pos < len(remaining) else capacity) - length,
        )
    return remaining


def _assert_tightly_packed(rows: list, capacity: int) -> None:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        *offsets, end = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets and end <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    assert (
        len(sequences)
        <= 1.01
        * len(_best_fit_remaining_capacities([r.length for r in rows], capacity))
        + 1
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    parts = [
        *"    \n\t\r\x00\x1c\x7f\x85\xa0 　<'.1é漢🙂",
        "'s",
        "ll",
        "the",
        "<|endoftext|>",
    ]
    encoder = Encoder(tokenizer_path(name), end_id=2)
    for max_parts in (14, 0, 14):
        texts = [
            "".join(rng.choices(parts, k=rng.randint(0, max_parts)))
            for _ in range(1500)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected


def test_document_chunks_are_complete_and_tightly_packed(spark, encoded):
    rows = queries.get_packing_layout(
        with_conflicting_columns(create_documents_df(spark, [r[:2] for r in encoded]))
    ).collect()
    expected = []
    for doc_id, _, ids in encoded:
        boundaries = [0, *reversed(range(len(ids), 0, -1024))]
        for chunk_index, (start, stop) in enumerate(pairwise(boundaries)):
            checksum = zlib.crc32(np.array(ids[start:stop], "<u4").tobytes())
            expected.append((doc_id, chunk_index, start, stop - start, checksum))
    assert to_multiset([row[:5] for row in rows]) == to_multiset(expected)
    _assert_tightly_packed(rows, 1024)


@pytest.mark.parametrize(
    "choices", [range(1, 101), range(20, 50), range(1, 9), [1], [100], [1, 1, 34, 51]]
)
def test_packing_is_as_tight_as_best_fit_decreasing(
    spark, no_broadcast, many_partitions, choices
):
    lengths = random.Random(3).choices(choices, k=3000)
    rows = pack_pieces(
        with_conflicting_columns(
            create_df(spark, [(n,) for n in lengths], "length int")
        ),
        100,
    ).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert {(row.key, row.size) for row in rows} == {("own", "own")}
    _assert_tightly_packed(rows, 100)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(create_df(spark, [(5,), (length,)], "length int"), 10)


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_segment_tree_selects_best_fit_bin(capacity):
    lengths = np.random.default_rng(capacity).integers(1, capacity + 1, 500)
    sequence_ids, _ = token_shards.best_fit_decreasing(lengths, capacity)
    remaining = capacity - np.bincount(sequence_ids, lengths)
    assert sorted(remaining) == _best_fit_remaining_capacities(
        lengths.tolist(), capacity
    )


@pytest.mark.parametrize(("capacity", "shard_tokens"), [(128, 1), (70_000, 1 << 20)])
def test_parquet_round_trip_preserves_all_token_ids(
    spark, encoded, tmp_path, capacity, shard_tokens
):
    docs = with_conflicting_columns(
        create_documents_df(spark, [row[:2] for row in encoded])
    )
    encoder = Encoder(tokenizer_path(queries.TOKENIZER), end_id=2)
    sequences = token_shards.build_packed_sequences(
        docs, encoder, capacity, shard_tokens
    )
    token_shards.write_sequences(sequences, str(tmp_path / "packed"))
    (batch,) = pq.read_table(tmp_path / "packed").combine_chunks().to_batches()
    input_ids, position_ids, boundaries = token_shards.to_training_arrays(batch)
    assert (
        input_ids.shape
        == position_ids.shape
        == (len(batch["sequence_id"].unique()), capacity)
    )

    chunks, expected_boundaries = [], {input_ids.size}
    for row_index, row in enumerate(batch.to_pylist()):
        assert row["cu_seqlens"][0] == 0 and row["cu_seqlens"][-1] == row["n_tokens"]
        assert (input_ids[row_index, row["n_tokens"] :] == 2).all()
        expected_boundaries.update(
            row_index * capacity + offset for offset in row["cu_seqlens"]
        )
        for *chunk_key, (start, stop) in zip(
            row["doc_ids"], row["pieces"], pairwise(row["cu_seqlens"])
        ):
            assert position_ids[row_index, start:stop].tolist() == list(
                range(stop - start)
            )
            chunks.append(
                (*chunk_key, tuple(input_ids[row_index, start:stop].tolist()))
            )
    assert boundaries.tolist() == sorted(expected_boundaries)
    expected = [
        (doc_id, start // capacity, tuple(ids[start : start + capacity]))
        for doc_id, _, ids in encoded
        for start in range(0, len(ids), capacity)
    ]
    assert to_multiset(chunks) == to_multiset(expected)


def test_token_ids_are_never_shuffled(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    encoder = Encoder(tokenizer_path(queries.TOKENIZER), end_id=2)
    assert "Exchange" not in get_physical_plan(
        token_shards.build_packed_sequences(docs, encoder)
    )
