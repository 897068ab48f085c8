"""Test BPE encoding and decoding against the Hugging Face tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallystar.llm import bpe
from tallystar.llm.merges import Merges
from tallystar.llm.queries import load_standard_vocabulary, token_digests
from tallystar.llm.tables import read_table
from tallystar.sources.frames import local_frame
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return load_standard_vocabulary()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    )


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_sample_corpus_encoding_matches_reference(spark, medium_dir, library):
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    encoded = {
        doc_id: library.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(texts[doc_id]))
        for doc_id, ids in encoded.items()
    ]
    assert sorted(token_digests(spark, medium_dir).collect()) == sorted(expected)


def test_edge_case_texts_match_reference_and_round_trip(spark, vocabulary, library):
    rng = random.Random(1)
    fragments = [
        "<|endoftext|>",
        "<|endof",
        " ",
        "  ",
        "\n",
        "'s",
        "'LL",
        "a",
        "aa",
        "the",
        "0",
        "00",
        "!",
        "=",
        "é",
        "漢",
    ]
    fragments += ["'", "'ll", "'r", "e", "\t", "\u00a0"]
    code_points = [cp for cp in range(0x33500) if not 0xD800 <= cp < 0xE000]
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 5001,
        "".join(rng.choices("abcdefgh", k=20_000)),
        "<|endoftext|>" * 2,
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        "".join(f"{chr(cp)}'s a{chr(cp)}1" for cp in rng.sample(code_points, 20))
        for _ in range(300)
    ]
    docs_df = with_conflicting_columns(documents(spark, texts)).withColumnRenamed(
        "size", "token_ids"
    )
    for row in bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).collect():
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")


def test_decoding_invalid_token_ids_matches_reference(spark, vocabulary, library):
    rng = random.Random(2)
    sequences = [rng.choices([*range(256), 50256, 60000], k=12) for _ in range(200)]
    tokens_df = local_frame(
        spark,
        [(ids,) for ids in [*sequences, None, [None, -1, 0]]],
        "token_ids array<int>",
    )
    expected = [
        *(library.decode(ids, skip_special_tokens=False) for ids in sequences),
        "",
        "!",
    ]
    assert [
        row.decoded for row in bpe.decode(tokens_df, vocabulary).collect()
    ] == expected
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []


def test_falls_back_to_merging_only_when_longest_match_is_wrong(
    vocabulary, monkeypatch
):
    rng = random.Random(3)
    merges = vocabulary.merges
    fallback_words = []
    words = [bytes(rng.choices(b"aaeinst0=", k=rng.randint(1, 9))) for _ in range(5000)]
    greedy_ids, word_indices = merges.longest_matches(pa.array(words))
    mismatches = [
        word
        for i, word in enumerate(words)
        if greedy_ids[word_indices == i].tolist() != merges.merge(word)
    ]

    def spy_merge_together(failed_words: pa.Array) -> pa.Array:
        fallback_words.extend(failed_words.to_pylist())
        return Merges.merge_together(merges, failed_words)

    monkeypatch.setattr(merges, "merge_together", spy_merge_together)
    assert merges.encode(pa.array(words)).to_pylist() == list(map(merges.merge, words))
    assert fallback_words == mismatches and 0 < len(mismatches) < len(words)


def test_token_unreachable_by_merges_is_not_emitted():
    ids = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"abc": 258,
    }
    merges = Merges(ids, [(b"b", b"c"), (b"a", b"b"), (b"ab", b"c")])
    assert merges.encode(pa.array([b"abc"])).to_pylist() == [[ord("a"), 256]]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
