"""A BPE vocabulary with an end-of-word suffix, loaded from a ``tokenizers`` JSON file."""

import json
import re
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cupel.llm.batches import lengths_to_offsets
from cupel.llm.merges import MergeTable

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "normalized")

# A plain word is a run of Latin-1 letters with at most one trailing punctuation mark.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = re.compile(f"[{_PLAIN_LETTERS}]+[{_PLAIN_PUNCTUATION}]?")


class Vocabulary:
    """A byte-level tokenizer that drops whitespace, so words can be encoded independently.

    Words are preprocessed by the normaliser and pre-tokenizer defined in the file. This class
    implements merging and decoding. It does not truncate, pad or add special tokens.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        _validate_tokenizer(config, tokenizer)
        model = config["model"]
        ids = tokenizer.get_vocab()
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._tokens = pa.array(
            map(tokenizer.id_to_token, range(max(ids.values()) + 1))
        )

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merge_rules = [
            (ids[left], ids[right], ids[left + right]) for left, right in pairs
        ]
        self._merges = MergeTable(np.array(merge_rules, np.int64).reshape(-1, 3))

        # Each special token is its own piece: one placeholder character beyond the byte alphabet.
        alphabet = ByteLevel.alphabet()
        special_base = ord(max(alphabet)) + 1
        specials = sorted(
            (t["content"] for t in config["added_tokens"]), key=len, reverse=True
        )
        self._special_letters = {
            token: chr(special_base + i) for i, token in enumerate(specials)
        }
        self._special = re.compile(f"({'|'.join(map(re.escape, specials)) or '(?!)'})")
        self._inner_ids, self._final_ids = np.zeros(
            (2, special_base + len(specials)), np.int32
        )
        for char in alphabet:
            self._inner_ids[ord(char)] = ids[char]
            self._final_ids[ord(char)] = ids[char + model["end_of_word_suffix"]]
        self._final_ids[special_base:] = [ids[token] for token in specials]
        self._plain_spelling = self._learn_plain_spelling()

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a ``tokenizer.json`` from a local path or any URI that Spark can read."""
        if urlsplit(path).scheme:
            return cls(spark.read.text(path, wholetext=True).first()[0])
        return cls(Path(path).read_text("utf-8"))

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word. Words must not contain ASCII whitespace."""
        pieces, word_offsets = [], [0]
        for word in words:
            pieces += self._pieces(word)
            word_offsets.append(len(pieces))
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        symbols = self._inner_ids[code_points]
        last_indices = lengths_to_offsets(lengths)[1:] - 1
        symbols[last_indices] = self._final_ids[code_points[last_indices]]
        merged = self._merges.apply(symbols, lengths)
        return pa.ListArray.from_arrays(
            merged.offsets.take(word_offsets), merged.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to space-separated tokens, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(self._tokens))
        offsets = lengths_to_offsets(is_known)[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        tokens = self._tokens.take(flat_ids[is_known])
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), " ")

    def _pieces(self, word: str) -> list[str]:
        if self._plain_spelling and _PLAIN_WORD_PATTERN.fullmatch(word):
            return word.translate(self._plain_spelling).split()
        if word in self._special_letters:
            return [self._special_letters[word]]
        if self._special.search(word):
            return [
                piece
                for part in self._special.split(word)
                for piece in self._pieces(part)
            ]
        return self._split(word)

    def _split(self, word: str) -> list[str]:
        normalized = self._normalizer.normalize_str(word) if self._normalizer else word
        return [piece for piece, _ in self._splitter.pre_tokenize_str(normalized)]

    def _learn_plain_spelling(self) -> dict[int, str]:
        """Build a translation table that preprocesses plain words ten times faster.

        Returns an empty table, disabling this fast path, if it disagrees with the tokenizer.
        """
        table = {ord(letter): "".join(self._split(letter)) for letter in _PLAIN_LETTERS}
        table |= {ord(mark): f" {mark}" for mark in _PLAIN_PUNCTUATION}
        probes = (_PLAIN_LETTERS * 2 + mark for mark in _PLAIN_PUNCTUATION)
        return (
            table
            if all(p.translate(table).split() == self._split(p) for p in probes)
            else {}
        )


def _validate_tokenizer(config: dict, tokenizer: Tokenizer) -> None:
    model = config["model"]
    splitter = tokenizer.pre_tokenizer
    pieces = (
        [piece for piece, _ in splitter.pre_tokenize_str("a \né")] if splitter else []
    )
    if (
        pieces != ["a", "Ã©"]
        or not model.get("end_of_word_suffix")
        or config["decoder"]
        or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        or any(
            t[option]
            for t in config["added_tokens"]
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
    ):
        raise ValueError(
            "Expected a plain byte-level BPE with word ends that drops white space"
        )
