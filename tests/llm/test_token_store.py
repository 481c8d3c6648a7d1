import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, models

from flagfall.llm import queries
from flagfall.llm.token_store import ShardReader, TokenStore
from tests.llm.tables import table, collect_sorted_tuples


def expected_file_contents(tokenizer, rows, end_id=0):
    """Return the expected (doc ID, start offset, token count, token bytes) per row. ``rows`` must be sorted."""
    ids_per_doc = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (row[0], offset, len(ids), np.array(ids, "<u4").tobytes())
        for row, offset, ids in zip(rows, offsets, ids_per_doc)
    ]


def test_edge_case_rows_round_trip_in_order(spark, tokenizer_path, library, tmp_path):
    rows = [
        (None, "no id"),
        (-(2**63), "least"),
        (1, None),
        (2, ""),
        (3, "a <|endoftext|>"),
        (3, "a <|endoftext|>"),
    ]
    rows += [(4, "A very long text. " * 50_000), (2**63 - 1, "größte 😀")]
    docs_df = table(
        spark,
        [(*row, 9, 9) for row in reversed(rows)],
        "doc_id long, text string, start int, ids int",
    )
    store = TokenStore.write(
        docs_df, str(tmp_path / "a store"), tokenizer_path, end_id=0
    )
    assert collect_sorted_tuples(store.documents()) == expected_file_contents(
        library, rows
    )


def test_shards_roll_over_when_full_and_support_random_access(
    spark, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "1"})
    # This vocabulary covers token IDs wider than 16 bits and a token that contains a space.
    tokenizer = Tokenizer(models.WordLevel({"?": 1, "a b": 70_000}, "?"))
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    rows = [
        (-(2**63), "a b"),
        (0, ""),
        (2**62, "long " * 1_000_000),
        (2**62 + 1, "a b"),
    ]
    TokenStore.write(
        table(spark, rows), str(tmp_path / "store"), path, end_id=2, shard_tokens=3
    )
    store = TokenStore(spark, str(tmp_path / "store"))
    assert collect_sorted_tuples(store.documents()) == expected_file_contents(
        tokenizer, rows, end_id=2
    )
    first_shard, second_shard = map(
        ShardReader, store.shards().orderBy("start").collect()
    )
    assert [
        first_shard[2].tolist(),
        first_shard[0].tolist(),
        second_shard[-1].tolist(),
    ] == [[1, 2], [70_000, 2], [70_000, 2]]
    assert first_shard.documents_at(np.arange(5)).tolist() == [0, 0, 1, 2, 2]


def test_empty_store_ignores_orphaned_files_and_rejects_overwrite(spark, tmp_path):
    store = TokenStore.write(
        table(spark, []), str(tmp_path / "store"), queries.BYTE_TOKENIZER, end_id=0
    )
    (tmp_path / "store" / "000000-0000-lost-attempt.bin").write_bytes(bytes(8))
    assert store.documents().count() == 0
    with pytest.raises(FileExistsError):
        TokenStore.write(
            table(spark, []), store.folder, queries.BYTE_TOKENIZER, end_id=0
        )


def test_corpus_checksums_match_reference(spark, small_tables, tokenizer_path, library):
    docs = (
        pq.read_table(f"{small_tables}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    expected = expected_file_contents(
        library, [(doc["doc_id"], doc["text"]) for doc in docs]
    )
    actual = collect_sorted_tuples(
        queries.token_files(spark, small_tables, tokenizer_path)
    )
    assert actual == [(*row, zlib.crc32(token_bytes)) for *row, token_bytes in expected]
