"""Tests for BPE encoding and decoding against ``tokenizers``, plus transducer unit tests."""

import os
import random
import tracemalloc
from pathlib import Path
from string import ascii_lowercase

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cupel.llm.bpe import compile_lexicon, decode_documents, encode_documents
from cupel.llm.queries import VOCABULARY_FILE, read_vocabulary
from cupel.llm.transducer import Transducer
from cupel.llm.vocabulary import Vocabulary
from tests.compare import to_multiset
from tests.llm.corpora import DOCS_SCHEMA, generate_text

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's WE'LL 'd ''s don't!!! 12,345.6",
    "Été, ÀÞ. µªºÿß? x: Ÿ! a.b a.. .a a×b,",
    "ΟΔΟΣ İstanbul ǅ Straße e\u0301 \u0301x ﬁ Ⅷ ½",
    "a\u00a0b\u2003c\x1cd\x85e\u200bf \u00a0 \x00",
    "日本語のテキスト 한국어 😀👍🏽",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <|endoftext|><|endoftext|",
    "a" * 64 + " " + "a" * 65 + " " + "thethe" * 3000 + " " + "!" * 999,
]


@pytest.fixture(scope="module")
def folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def library(folder) -> Tokenizer:
    return Tokenizer.from_file(str(folder / VOCABULARY_FILE))


@pytest.fixture(scope="module")
def vocabulary(spark) -> Vocabulary:
    return read_vocabulary(spark)


@pytest.mark.parametrize("max_words", [0, 300])
def test_encode_and_decode_match_reference_tokenizer(
    frame, library, vocabulary, max_words
):
    rng = random.Random(0)
    chars = "".join(EDGE_CASE_TEXTS[1:-1])
    random_texts = [
        "".join(rng.choices(chars, k=rng.randrange(200))) for _ in range(100)
    ]
    rows = list(
        enumerate([*EDGE_CASE_TEXTS * 30, *random_texts, generate_text(1, 60_000)])
    )
    rows += [rows[3], (None, "no id")]
    docs = frame([(*row, 1) for row in rows], f"{DOCS_SCHEMA}, token_ids int")

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        ids = library.encode(text or "", add_special_tokens=False).ids
        return doc_id, ids, library.decode(ids, skip_special_tokens=False)

    lexicon = compile_lexicon(docs, vocabulary, max_words)
    assert lexicon.look_up(pa.array(["the"]))[0].all() == bool(max_words)
    encoded = encode_documents(docs, vocabulary, lexicon, with_decoded=True)
    assert to_multiset(encoded) == to_multiset(build_expected_row(*row) for row in rows)


def test_decode_skips_invalid_token_ids(frame, library, vocabulary):
    ids = library.encode("Hello, world").ids
    rows = [(1, ids, 0), (2, None, 0), (3, [], 0), (4, [None, *ids, 10**6, -1], 0)]
    encoded = frame(rows, "doc_id long, token_ids array<int>, decoded int")
    text = "hello</w> ,</w> world</w>"
    decoded = decode_documents(encoded, vocabulary).drop("token_ids")
    assert to_multiset(decoded) == to_multiset([(1, text), (2, ""), (3, ""), (4, text)])


def test_encode_empty_input_returns_no_rows(frame, vocabulary):
    docs = frame([], DOCS_SCHEMA)
    assert (
        encode_documents(docs, vocabulary, compile_lexicon(docs, vocabulary)).collect()
        == []
    )


def test_rejects_whitespace_preserving_tokenizer(spark, folder):
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary.read(spark, (folder / "byte_bpe_50k.json").resolve().as_uri())


def test_memory_mapped_transducer_matches_only_lexicon_words(tmp_path):
    lexicon = {"walk": [1], "walked": [1, 3], "wall": [2], "é": [5, 6], "void": []}
    (tmp_path / "lexicon").write_bytes(Transducer.compile(lexicon).to_bytes())
    words = ["wal", "walked", "walks", "void", "e", "é", "wall", "walk", "zzz"]
    is_known, ids = Transducer.memory_map(str(tmp_path / "lexicon")).look_up(
        pa.array(words)
    )
    assert is_known.tolist() == [word in lexicon for word in words]
    assert ids.to_pylist() == [lexicon[word] for word in words if word in lexicon]


def test_transducer_shares_states_for_common_suffixes():
    def build_fst(stems: list[str]) -> Transducer:
        suffixes = {"": [], "ed": [100], "ing": [101]}
        return Transducer.compile(
            {
                stem + suffix: [i, *ids]
                for i, stem in enumerate(stems)
                for suffix, ids in suffixes.items()
            }
        )

    assert (
        build_fst(["walk", "talk", "balk"]).n_states
        == build_fst(["walk"]).n_states
        == 10
    )


def test_compile_lexicon_peak_memory_is_bounded(frame, vocabulary):
    rng = random.Random(3)
    words = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(40_000)]
    docs = frame([(1, " ".join(words * 2))], DOCS_SCHEMA)
    compile_lexicon(docs, vocabulary, max_words=1)
    tracemalloc.start()
    try:
        lexicon = compile_lexicon(docs, vocabulary)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    is_known, ids = lexicon.look_up(pa.array(words))
    assert (
        is_known.all() and ids.to_pylist() == vocabulary.encode_words(words).to_pylist()
    )
    assert peak_bytes < 700 * len(words)
