"""Byte-level BPE vocabularies, read from the JSON files of the `tokenizers` library."""

import json
import os
import re
import sys
from dataclasses import dataclass
from functools import cache
from itertools import chain
from pathlib import Path

from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Options that change how text is split or merged. Plain byte-level BPE uses none of them.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")
# All letters, digits and whitespace are in the first four Unicode planes, outside the surrogate range.
_TEXT_CODE_POINTS = range(0xD800), range(0xE000, 0x40000)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's lookup tables.

    tokens: the bytes of each token, indexed by token id.
    byte_ids: the token id of each single byte.
    merges: (left, right, merged) token ids, in priority order.
    added: the ids of added tokens, which are matched as whole strings before pre-tokenization.
    source: the raw JSON of the tokenizer file.
    """

    tokens: list[bytes]
    byte_ids: list[int]
    merges: list[tuple[int, int, int]]
    added: dict[str, int]
    source: str


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a local tokenizer file, defaulting to `$TOKENIZER_DIR/byte_bpe_50k.json`.

    Executors receive the tables through Spark and don't need the file. Raises ValueError for any tokenizer other
    than plain byte-level BPE.
    """
    file = (
        Path(path)
        if path
        else Path(os.environ[TOKENIZER_FOLDER_VARIABLE], DEFAULT_TOKENIZER)
    )
    source = file.read_text(encoding="utf-8")
    config = json.loads(source)
    if not _is_plain_byte_level(config):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")

    token_to_id = config["model"]["vocab"]
    char_to_byte = _byte_alphabet()
    added = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_bytes = {
        idx: bytes(map(char_to_byte.__getitem__, text))
        for text, idx in token_to_id.items()
        if text not in added
    }
    id_to_bytes |= {idx: text.encode() for text, idx in added.items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    merges = [
        (token_to_id[left], token_to_id[right], token_to_id[left + right])
        for left, right in pairs
    ]
    byte_ids = [
        token_to_id[character]
        for character in sorted(char_to_byte, key=char_to_byte.get)
    ]

    defined_ids = set(byte_ids)
    for left, right, merged in merges:
        if left not in defined_ids or right not in defined_ids or merged in defined_ids:
            raise ValueError(
                f"the merges of {file} don't make each token once and before its use"
            )
        defined_ids.add(merged)
    return Vocabulary(
        [id_to_bytes.get(idx, b"") for idx in range(max(id_to_bytes) + 1)],
        byte_ids,
        merges,
        added,
        source,
    )


def pretokenizer_pattern(max_code_point: int = sys.maxunicode) -> re.Pattern:
    """Build the byte-level BPE pre-tokenizer regex for text up to `max_code_point`. Merges never span two matches."""
    letter, number, space = (
        "".join(
            rf"\U{first:08x}-\U{last:08x}"
            for first, last in _code_point_ranges(name)
            if first <= max_code_point
        )
        for name in (r"\p{L}", r"\p{N}", r"\s")
    )
    runs = f" ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
    return re.compile(
        f"'(?:[stmd]|re|ve|ll)|{runs}|[{space}]+(?![^{space}])|[{space}]+"
    )


@cache
def _code_point_ranges(character_class: str) -> list[tuple[int, int]]:
    """Return a character class's code point ranges, using the Unicode tables of `tokenizers` rather than Python's."""
    all_chars = "".join(map(chr, chain(*_TEXT_CODE_POINTS)))
    runs = Split(Regex(f"[^{character_class}]+"), "removed").pre_tokenize_str(all_chars)
    return [(ord(run[0]), ord(run[-1])) for run, _ in runs]


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, _MODEL_OPTIONS))
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in _ADDED_TOKEN_OPTIONS
        )
    )


def _byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Visible Latin-1 maps to itself; other bytes use consecutive characters from U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + offset): byte for offset, byte in enumerate(remapped)
    }
