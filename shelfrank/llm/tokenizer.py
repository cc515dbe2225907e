"""Split texts into pre-tokens so that each distinct pre-token only needs to be encoded once.

A BPE tokenizer splits text with a regex and never merges across those boundaries. ``cut`` splits only where the regex
is guaranteed to split, so a text's token ids are the concatenation of its pre-tokens' ids. Ordinary words and
punctuation become individual pre-tokens; anything unusual is left unsplit for the tokenizer to handle.
SentencePiece only guarantees a boundary before spaces, so those models use ``cut_at_spaces`` instead.
Each tokenizer library is imported lazily when a file in its format is loaded, so other operators do not require it.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Split pattern used by tokenizers that keep words, digits and punctuation and discard whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CUT_PRESERVING_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Latin, Greek and Cyrillic characters that are letters in every Unicode version, including after normalization.
_LETTERS = "".join(
    letter
    for letter in map(chr, range(0x530))
    if unicodedata.ucd_3_2_0.category(letter)[0] == "L"
    and unicodedata.normalize("NFC", letter).lower().isalpha()
)
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")

# Character classes. Split before a _BLANK that follows non-whitespace, and before punctuation (_STOP) after a letter.
_BLANK, _OTHER_SPACE, _LETTER, _STOP, _OTHER = range(5)
_LAST_SPACE = 0x3000

# Byte-to-Unicode mapping that byte-level vocabularies use for non-printable Latin-1 bytes.
_BYTE_SPELLING = {
    byte: 256 + index for index, byte in enumerate([*range(33), *range(127, 161), 173])
}

# The symbol that represents a space in SentencePiece vocabularies.
_SPACE_PIECE = "\N{LOWER ONE EIGHTH BLOCK}"


def _classify_char(character: str) -> int:
    if character.isspace() or character == "\N{MONGOLIAN VOWEL SEPARATOR}":
        return _BLANK if character in " \t\n\r" else _OTHER_SPACE
    return (
        _STOP
        if character in "!\"#$%&'()*,-./:;?"
        else _LETTER if character in _LETTERS else _OTHER
    )


_CHAR_CLASSES = np.array(
    [_classify_char(chr(code_point)) for code_point in range(_LAST_SPACE + 2)], np.uint8
)


def _as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets (each text's start, then the total length)."""
    texts = texts.cast(pa.string())
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _split(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split at text boundaries and between the adjacent bytes marked by ``split_mask``, without copying ``data``."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_mask
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    pre_tokens = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pre_tokens, np.searchsorted(boundaries, offsets)


def cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts into a flat pre-token array and offsets (each text's start, then the total count)."""
    data, offsets = _as_bytes(texts)
    classes = np.frombuffer(
        bytearray(data).translate(_CHAR_CLASSES[:256].tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes[non_ascii] = np.repeat(
        _CHAR_CLASSES.take(code_points, mode="clip"),
        2 + (code_points >= 0x800) + (code_points >= 0x10000),
    )

    before, after = classes[:-1], classes[1:]
    return _split(
        data,
        offsets,
        (before >= _LETTER) & (after == _BLANK)
        | (before == _LETTER) & (after == _STOP),
    )


def cut_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like ``cut``, for SentencePiece. Each pre-token starts with spaces; a text's first gets the dummy prefix."""
    texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_PIECE, " ")
    data, offsets = _as_bytes(
        pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
    )
    is_space = data == ord(" ")
    return _split(data, offsets, ~is_space[:-1] & is_space[1:])


class PreTokenEncoder:
    """Encodes a pre-token into token ids. Special tokens in the input are recognized, but none are added."""

    def __init__(self, config_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(config_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        probe_tokens = [
            part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")
        ]
        self.keeps_text = self.tokenizer.normalizer is None and probe_tokens == [
            " a".translate(_BYTE_SPELLING)
        ]

    def __call__(self, pre_token: str) -> list[int]:
        if self.keeps_text and _PLAIN_WORD.fullmatch(pre_token):
            # Fast path: skipping the tokenizer's own pre-tokenization and offset tracking halves the encoding time.
            byte_level_text = (
                pre_token.encode().decode("latin-1").translate(_BYTE_SPELLING)
            )
            return [piece.id for piece in self.model.tokenize(byte_level_text)]
        return self.tokenizer.encode(pre_token, add_special_tokens=False).ids


class SentencePieceEncoder:
    """Encodes a ``cut_at_spaces`` pre-token into ids. Special tokens are treated as plain text, and none are added."""

    def __init__(self, model_proto: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model_proto)

    def __call__(self, pre_token: str) -> list[int]:
        # The model re-adds the leading space as its dummy prefix, unless the remaining text is empty.
        return self.processor.encode(pre_token[1:]) or [
            self.processor.piece_to_id(_SPACE_PIECE)
        ]

    def respects_cuts(self) -> bool:
        """Return whether normalization only adds a leading space and no piece crosses a word boundary."""
        probe = "  " + "".join(map(chr, range(1, _LAST_SPACE + 1))) + "  "
        pieces = self.processor.id_to_piece(list(range(self.processor.vocab_size())))
        preserves_text = self.processor.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_PIECE
        )
        return preserves_text and not any(
            _SPACE_PIECE in piece.lstrip(_SPACE_PIECE) for piece in pieces
        )


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _is_split_safe(config: dict) -> bool:
    """Return whether the tokenizer encodes the pre-tokens produced by ``cut`` independently of each other."""

    def is_supported_splitter(step: dict) -> bool:
        if step["type"] == "Split":
            return (step["pattern"], step["behavior"], step["invert"]) == (
                {"Regex": _WORD_PATTERN},
                "Removed",
                True,
            )
        return is_unprefixed_byte_level(step) and step.get("use_regex", True)

    def is_unprefixed_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    def is_safe_added_token(token: dict) -> bool:
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return (
            not depends_on_context
            and re.fullmatch(r"[<\[][\w|]+[>\]]|</\w+>", token["content"]) is not None
        )

    first_step, *other_steps = _get_stage_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{"type": None}]
    return (
        is_supported_splitter(first_step)
        and all(map(is_unprefixed_byte_level, other_steps))
        and all(
            step in _CUT_PRESERVING_NORMALIZERS
            for step in _get_stage_steps(config["normalizer"], "normalizers")
        )
        and all(map(is_safe_added_token, config["added_tokens"]))
        and not config["model"].get("dropout")
    )


class BroadcastTokenizer(NamedTuple):
    """Executor-side tokenizer handle: a compatible pre-tokenization function and a factory for the encoder."""

    cut: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    load_encoder: Callable[[], Callable[[str], list[int]]]


def broadcast_tokenizer(spark: SparkSession, path: str) -> BroadcastTokenizer:
    """Broadcast a SentencePiece ``.model`` file or a JSON config for the ``tokenizers`` library.

    Relative paths are resolved against ``$TOKENIZER_DIR``.
    """
    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), path), "rb") as file:
        content = file.read()
    if path.endswith(".model"):
        split_fn, encoder_cls, supported = (
            cut_at_spaces,
            SentencePieceEncoder,
            SentencePieceEncoder(content).respects_cuts(),
        )
    else:
        content = content.decode()
        split_fn, encoder_cls, supported = (
            cut,
            PreTokenEncoder,
            _is_split_safe(json.loads(content)),
        )
    if not supported:
        raise ValueError(
            f"{path} may merge across words or rewrite their borders, so they cannot be encoded apart."
        )
    broadcast_content = spark.sparkContext.broadcast(content)
    return BroadcastTokenizer(split_fn, lambda: encoder_cls(broadcast_content.value))
