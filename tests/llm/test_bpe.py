import hashlib
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, models

from flagfall.llm import bpe, chunks, queries
from flagfall.llm.merges import MergeRules
from tests.llm.tables import sort_rows, table, collect_sorted_tuples

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x00\x1c\x85\xa0 　́'.<1²aAΣİßжあ😀",
    "'s",
    "the",
    "<|endoftext|>",
    "<|startoftext|>",
]


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def make_edge_case_texts(count):
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    ]


def test_codec_matches_reference_on_edge_case_texts_with_full_cache(
    tokenizer_path, library, monkeypatch
):
    monkeypatch.setattr(chunks, "_MEMORY_BYTES", 500)
    codec = bpe.BpeCodec(Path(tokenizer_path).read_text(encoding="utf-8"))
    texts = make_edge_case_texts(8000)
    for batch in (texts[:4000], texts[4000:]):
        encoded = codec.encode(pa.array(batch))
        expected = [encode_token_ids(library, text) for text in batch]
        assert encoded.to_pylist() == expected
        assert codec.decode(encoded).to_pylist() == library.decode_batch(
            expected, skip_special_tokens=False
        )


@pytest.mark.parametrize("shuffled", [False, True])
def test_token_ids_match_reference_for_random_merge_rules(shuffled):
    rng = random.Random(1)
    for _ in range(25):
        tokens, merges = ["a", "b", "c"], []
        while len(merges) < 14:
            left, right = rng.choices(tokens, k=2)
            if left + right not in tokens:
                merges.append((left, right))
                tokens.append(left + right)
        if shuffled:
            rng.shuffle(merges)
        vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
        words = [
            "".join(rng.choices([*tokens, "?"], k=rng.randrange(6))) for _ in range(200)
        ]
        ids, offsets = MergeRules(vocabulary, merges).encode(words)
        reference_tokenizer = Tokenizer(models.BPE(vocabulary, merges))
        assert pa.ListArray.from_arrays(offsets, ids).to_pylist() == [
            encode_token_ids(reference_tokenizer, word) for word in words
        ]


def test_only_words_failing_validation_fall_back_to_exact_merge(monkeypatch):
    rules = MergeRules(
        {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4}, [("b", "c"), ("a", "b")]
    )
    fallback_words = []
    merge_exactly = rules.merge_exactly
    monkeypatch.setattr(
        rules,
        "merge_exactly",
        lambda word: fallback_words.append(word.copy()) or merge_exactly(word),
    )
    assert rules.encode(["abab", "abc", "bca"])[0].tolist() == [4, 4, 0, 3, 3, 0]
    assert fallback_words == [[0, 1, 2]]


def test_handles_edge_case_rows_and_preserves_other_columns(
    spark, tokenizer_path, library
):
    rows = [
        (None, "No id"),
        (1, None),
        (2, ""),
        (3, "Twice"),
        (3, "Twice"),
        (4, "ab" * 20_000 + " long" * 200_000),
    ]
    docs_df = table(
        spark,
        [(*row, "x", 7) for row in rows],
        "doc_id long, text string, token_ids string, decoded int",
    )
    encoded_df = bpe.encode(docs_df.withColumn("a.b", docs_df.decoded), tokenizer_path)
    expected = sort_rows(
        (doc_id, 7, 7, encode_token_ids(library, text)) for doc_id, text in rows
    )
    assert collect_sorted_tuples(encoded_df) == expected
    assert collect_sorted_tuples(bpe.decode(encoded_df, tokenizer_path)) == [
        (doc_id, 7, library.decode(ids, skip_special_tokens=False))
        for doc_id, *_, ids in expected
    ]
    assert bpe.encode(table(spark, []), tokenizer_path, also_decode=True).count() == 0


def test_decode_skips_invalid_token_ids(spark, tokenizer_path, library):
    encoded_df = table(
        spark,
        [(1, None), (2, [None, -4, 127, 10**6, 500])],
        "doc_id long, token_ids array<int>",
    )
    assert collect_sorted_tuples(bpe.decode(encoded_df, tokenizer_path)) == [
        (1, ""),
        (2, library.decode([127, 500])),
    ]


def test_rejects_unsupported_tokenizer_config(spark, library, tmp_path):
    tokenizer_config = json.loads(library.to_str())
    tokenizer_config["model"]["byte_fallback"] = True
    (path := tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.encode(table(spark, []), str(path))


def test_corpus_digests_match_reference(spark, small_tables, tokenizer_path, library):
    def compute_digests(text):
        ids = encode_token_ids(library, text)
        hash_inputs = " ".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    docs = pq.read_table(f"{small_tables}/documents.parquet").to_pylist()
    expected = sort_rows((doc["doc_id"], *compute_digests(doc["text"])) for doc in docs)
    assert (
        collect_sorted_tuples(
            queries.bpe_round_trip(spark, small_tables, tokenizer_path)
        )
        == expected
    )
