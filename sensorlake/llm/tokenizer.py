"""Load byte-level BPE tokenizer files and pre-tokenize texts into words.

The ``tokenizers`` library is used only for normalization and pre-tokenization. BPE merges are
handled by the automaton.
"""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import lru_cache
from itertools import product
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import ByteLevel, PreTokenizer

from sensorlake.llm.automaton import Automaton, compile_merges
from sensorlake.llm.texts import from_utf8, lengths_to_offsets, to_utf8
from sensorlake.llm.word_paths import PathTable

# Each worker caches the results for this many short chunks, using about 80 MB.
_CACHE_MAX_ENTRIES = 500_000
_CACHE_MAX_CHUNK_LENGTH = 48

# Most chunks are "plain": a space followed by these letters. They need no normalization or splitting.
_PLAIN_CHUNK_RE = re.compile(r" [A-Za-zÀ-ÖØ-öø-ÿ]{1,48}")
_PLAIN_LETTERS = "".join(
    c for c in map(chr, range(256)) if _PLAIN_CHUNK_RE.match(f" {c}")
)

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NON_PRINTABLE_BYTES = tuple(
    byte for byte in range(256) if byte not in _PRINTABLE_BYTES
)
BYTE_SYMBOLS = "".join(
    chr(byte if byte in _PRINTABLE_BYTES else 0x100 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
)
SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in enumerate(BYTE_SYMBOLS)}

# There is always a word boundary between a letter and one of these characters.
_PUNCTUATION = ".,!?;:"
_IS_STOP, _IS_LETTER = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (_PUNCTUATION, ascii_letters)
)

_PROBE_CHUNKS = (
    "It's",
    " 42",
    "  Öl",
    ",",
    "\n\nb",
    ".",
    "\nc",
    "!",
    " d",
    "?e",
    ";'s",
    ":1",
)


@dataclass(frozen=True)
class BpeTokenizer:
    """Compiled state for encoding and decoding. Its size depends only on the vocabulary."""

    automaton: Automaton
    paths: PathTable
    labels: pa.Array
    specials: dict[str, int]
    special_pattern: re.Pattern
    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer
    word_end: str
    decodes_bytes: bool
    # Offset of the word in a plain chunk. Set only if the library is known to treat it as one word.
    plain_start: int | None = None
    lowers_plain: bool = False

    def plain_words(self, chunks: pa.Array) -> pa.Array:
        """Extract the single normalized word from each plain chunk."""
        words = pc.utf8_slice_codeunits(chunks, self.plain_start)
        return pc.utf8_lower(words) if self.lowers_plain else words

    def words(self, text: str) -> list[tuple[str | int, str]]:
        """Split ``text`` into (word, source text) pairs, each word as automaton symbols or a special token ID."""
        pairs = []
        for index, part in enumerate(self.special_pattern.split(text)):
            if index % 2:
                pairs.append((self.specials[part], part))
            elif part:
                part = self.normalizer.normalize_str(part) if self.normalizer else part
                pre_tokens = self.pre_tokenizer.pre_tokenize_str(part)
                pairs += [(word, part[start:end]) for word, (start, end) in pre_tokens]
        return pairs


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> BpeTokenizer:
    """Load and compile a ``tokenizers`` JSON file. Raises ValueError for unsupported settings."""
    return _compile_tokenizer(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=2)
def _compile_tokenizer(description: str) -> BpeTokenizer:
    settings = json.loads(description)
    _validate_settings(settings)
    model = settings["model"]
    hf_tokenizer = Tokenizer.from_str(description)
    word_suffix = model.get("end_of_word_suffix") or ""
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    special_tokens = {
        token["content"]: token["id"] for token in settings["added_tokens"]
    }
    regular_tokens = {
        label: token_id
        for label, token_id in model["vocab"].items()
        if label not in special_tokens
    }
    id_to_label = {
        token_id: label for label, token_id in (regular_tokens | special_tokens).items()
    }
    special_regex = "|".join(
        map(re.escape, sorted(special_tokens, key=len, reverse=True))
    )
    automaton = compile_merges(regular_tokens, merges, word_suffix)
    tokenizer = BpeTokenizer(
        automaton=automaton,
        paths=PathTable.of(automaton, SYMBOL_TO_BYTE),
        labels=pa.array(
            [id_to_label.get(token_id) for token_id in range(max(id_to_label) + 1)],
            pa.string(),
        ),
        specials=special_tokens,
        special_pattern=re.compile(f"({special_regex or '(?!)'})"),
        normalizer=hf_tokenizer.normalizer,
        pre_tokenizer=hf_tokenizer.pre_tokenizer,
        word_end=word_suffix,
        decodes_bytes=settings["decoder"] is not None,
    )
    chunked_words = [
        word for chunk in _PROBE_CHUNKS for word, _ in tokenizer.words(chunk)
    ]
    if chunked_words != [word for word, _ in tokenizer.words("".join(_PROBE_CHUNKS))]:
        raise ValueError(
            "words must end before white space, and between a letter and a stop"
        )
    return _with_fast_path(tokenizer)


def _with_fast_path(tokenizer: BpeTokenizer) -> BpeTokenizer:
    """Bypass the library for plain chunks if the output is identical for every pair of plain letters."""
    probe = " " + "".join(a + b for a in _PLAIN_LETTERS for b in _PLAIN_LETTERS)
    expected = [word for word, _ in tokenizer.words(probe)]
    if not any(
        _PLAIN_CHUNK_RE.fullmatch(f" {special_token}")
        for special_token in tokenizer.specials
    ):
        for start, lowercase in product((0, 1), (False, True)):
            candidate = replace(tokenizer, plain_start=start, lowers_plain=lowercase)
            word = candidate.plain_words(pa.array([probe]))[0].as_py()
            if [word.encode().decode("latin-1").translate(BYTE_SYMBOLS)] == expected:
                return candidate
    return tokenizer


def _validate_settings(settings: dict) -> None:
    model = settings["model"]
    added_tokens = settings["added_tokens"]
    if model["type"] != "BPE":
        raise ValueError("the model must be BPE")
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    checks = {
        "a model option": any(model.get(option) for option in unsupported_options),
        "an added token's option": any(
            token[flag] for token in added_tokens for flag in unsupported_flags
        ),
        "white space or a stop in an added token": any(
            re.search(rf"\s|\w[{_PUNCTUATION}]", token["content"])
            for token in added_tokens
        ),
        "its decoder": (settings["decoder"] or {"type": "ByteLevel"})["type"]
        != "ByteLevel",
        "an alphabet other than bytes": "ByteLevel"
        not in json.dumps(settings["pre_tokenizer"])
        or any(
            c + suffix not in model["vocab"]
            for c in ByteLevel.alphabet()
            for suffix in suffixes
        ),
    }
    if violations := [reason for reason, failed in checks.items() if failed]:
        raise ValueError(
            f"the tokenizer is not supported because of {', '.join(violations)}"
        )


@dataclass
class ChunkMapper:
    """Maps texts to numeric arrays, one chunk of whitespace and visible characters at a time.

    No word spans two chunks and most chunks repeat, so chunks are deduplicated before computing.
    Nearly all are plain. ``compute_plain`` receives their words as a batch and returns the
    concatenated values and the number of values per word. ``compute`` receives each other chunk
    individually and returns its values as the bytes of a ``dtype`` array.
    """

    tokenizer: BpeTokenizer
    compute_plain: Callable[[BpeTokenizer, pa.Array], tuple[np.ndarray, np.ndarray]]
    compute: Callable[[BpeTokenizer, str], bytes]
    dtype: type
    memo: dict[str, bytes] = field(default_factory=dict)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values of all texts and the offsets that delimit each text."""
        data, offsets = to_utf8(texts)
        chunk_offsets = _find_chunk_offsets(data, offsets)
        chunks = from_utf8(data, chunk_offsets).dictionary_encode()
        distinct = chunks.dictionary
        is_plain = np.zeros(len(distinct), bool)
        if self.tokenizer.plain_start is not None:
            is_plain = np.asarray(
                pc.match_substring_regex(distinct, rf"\A{_PLAIN_CHUNK_RE.pattern}\z")
            )
        results = pa.concat_arrays(
            [
                self._others(distinct.filter(~is_plain)),
                self._plain(distinct.filter(is_plain)),
            ]
        )
        result_indices = (
            np.where(
                is_plain, np.cumsum(is_plain) + np.sum(~is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        chunk_values = results.take(result_indices[chunks.indices.to_numpy()])
        return (
            chunk_values.flatten().to_numpy(),
            chunk_values.offsets.to_numpy()[np.searchsorted(chunk_offsets, offsets)],
        )

    def _plain(self, chunks: pa.Array) -> pa.Array:
        values, lengths = [], []
        if len(chunks):
            values, lengths = self.compute_plain(
                self.tokenizer, self.tokenizer.plain_words(chunks)
            )
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), np.asarray(values, self.dtype)
        )

    def _others(self, chunks: pa.Array) -> pa.Array:
        if len(self.memo) > _CACHE_MAX_ENTRIES:
            self.memo.clear()
        results = [
            self.memo.get(chunk) or self._learn(chunk) for chunk in chunks.to_pylist()
        ]
        values = np.frombuffer(b"".join(results), self.dtype)
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(list(map(len, results))) // values.itemsize, values
        )

    def _learn(self, chunk: str) -> bytes:
        result = self.compute(self.tokenizer, chunk)
        if len(chunk) <= _CACHE_MAX_CHUNK_LENGTH:
            self.memo[chunk] = result
        return result


def _find_chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Split between texts, at a space or newline after a visible character, and at punctuation after a letter."""
    is_visible = (data > 0x20) & (data < 0x7F)
    # No two-byte character from U+00C0 up is whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    is_letter = _IS_LETTER[data]
    # U+00C0 to U+00FF are letters, except for the multiplication and division signs.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    is_boundary[1:-1] |= is_letter[:-1] & _IS_STOP[data[1:]]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
