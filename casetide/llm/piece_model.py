"""Parse a SentencePiece model file and convert it to a Hugging Face ``tokenizers`` pipeline."""

import struct
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple, Self

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

MARKER = "▁"

# Enum values and field numbers from sentencepiece_model.proto.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
PIECES = 1
TRAINER_SPEC = 2
NORMALIZER_SPEC = 3
DENORMALIZER_SPEC = 5
PIECE, SCORE, TYPE = 1, 2, 3
MODEL_TYPE = 3
WHITESPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
CHARSMAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACES = 4
ESCAPE_WHITESPACES = 5

# Protocol buffer wire types.
VARINT, FIXED64, DELIMITED, FIXED32 = 0, 1, 2, 5


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A model's vocabulary and encoding settings. A piece's id is its index in ``pieces``."""

    pieces: tuple[Piece, ...]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    charsmap: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> Self:
        """Parse a model, raising ``ValueError`` if it is corrupt or cannot be converted exactly."""
        fields = _fields(model_bytes)
        trainer, normalizer, denormalizer = (
            _parse_singular_fields(b"".join(fields[field_number]))
            for field_number in (TRAINER_SPEC, NORMALIZER_SPEC, DENORMALIZER_SPEC)
        )
        model = cls(
            pieces=tuple(map(_parse_piece, fields[PIECES])),
            algorithm=trainer.get(MODEL_TYPE, UNIGRAM),
            byte_fallback=bool(trainer.get(BYTE_FALLBACK)),
            unknown_surface=trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            charsmap=normalizer.get(CHARSMAP, b""),
            dummy_prefix=bool(normalizer.get(ADD_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer.get(REMOVE_EXTRA_WHITESPACES, True)),
        )
        kinds = {piece.kind for piece in model.pieces}
        unsupported = {
            "no unknown piece": UNKNOWN not in kinds,
            "neither unigram nor BPE pieces": model.algorithm not in (UNIGRAM, BPE),
            "unmergeable BPE pieces": model.algorithm == BPE
            and kinds & {UNUSED, USER_DEFINED},
            "the marker at the end of words": trainer.get(WHITESPACE_AS_SUFFIX),
            "no marker for spaces": not normalizer.get(ESCAPE_WHITESPACES, True),
            "rules for denormalising": denormalizer.get(CHARSMAP),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"Cannot rebuild a model with {' and '.join(reasons)}")
        return model

    @property
    def keeps_words_apart(self) -> bool:
        """Whether encoding each word separately gives the same ids as encoding the full text."""
        stripped = (piece.text.lstrip(MARKER) for piece in self.pieces)
        is_local = self.squeeze_spaces or not self.charsmap
        return (
            self.dummy_prefix
            and is_local
            and not any(MARKER in text for text in stripped)
        )

    def parts(self, text: str, min_chars: int) -> Iterator[str]:
        """Split a text after every ``min_chars`` or more characters, at boundaries no piece spans.

        The chunks encode to the same ids as the full text, provided only the first gets the dummy
        prefix. The text is not split if the model normalises it or fuses unknown characters, since
        both depend on context across chunk boundaries.
        """
        start, end = 0, min_chars
        if self.byte_fallback and not self.charsmap and not self.squeeze_spaces:
            escaped = text.replace(" ", MARKER)
            while end < len(text):
                if (escaped[end - 1], escaped[end]) in self._neighbours:
                    end += 1
                else:
                    yield text[start:end]
                    start, end = end, end + min_chars
        yield text[start:]

    @cached_property
    def _neighbours(self) -> set[tuple[str, str]]:
        piece_texts = (piece.text for piece in self.pieces if piece.kind != BYTE)
        return {pair for text in piece_texts for pair in pairwise(text)}

    def tokenizer(self) -> Tokenizer:
        """Build a ``Tokenizer`` with the same normaliser, marker, pieces, byte fallback and ids."""
        tokens = list(map(self._name, self.pieces))
        unk_id = next(i for i, piece in enumerate(self.pieces) if piece.kind == UNKNOWN)
        build_model = self._unigram if self.algorithm == UNIGRAM else self._bpe
        tokenizer = Tokenizer(build_model(tokens, unk_id))

        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.squeeze_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|[ {MARKER}]+\z|(?<= ) +"), "")
            )
        if self.dummy_prefix:
            # Prepend here because Metaspace would skip the prefix if the text starts with a space.
            steps.append(normalizers.Prepend(MARKER))
        tokenizer.normalizer = normalizers.Sequence(steps)
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(MARKER, "never", split=False)

        chain = [
            decoders.ByteFallback(),
            decoders.Fuse(),
            decoders.Replace(MARKER, " "),
        ]
        tokenizer.decoder = decoders.Sequence(
            [*chain, decoders.Strip(" ", int(self.dummy_prefix))]
        )
        controls = (
            token for token, piece in zip(tokens, self.pieces) if piece.kind == CONTROL
        )
        tokenizer.add_special_tokens(list(controls))
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _name(self, piece: Piece) -> str:
        """Return the vocabulary token for a piece.

        Unknown, control and unused pieces get a leading space. Escaped text contains no spaces, so
        these tokens can never match it by accident.
        """
        if piece.kind == UNKNOWN:
            return f" {self.unknown_surface.removeprefix(' ')}"
        return f" {piece.text}" if piece.kind in (CONTROL, UNUSED) else piece.text

    def _unigram(self, tokens: list[str], unk_id: int) -> models.Model:
        """Build a unigram model, which picks the segmentation with the highest total score.

        A user-defined piece outscores any other segmentation. A byte token such as ``<0x41>``
        scores below its individual characters, so that literal text is not encoded as the byte.
        """
        min_score = min(piece.score for piece in self.pieces)
        score_overrides = {USER_DEFINED: 0.0, BYTE: len("<0x41>") * min_score - 1}
        scores = [score_overrides.get(piece.kind, piece.score) for piece in self.pieces]
        return models.Unigram(list(zip(tokens, scores)), unk_id, self.byte_fallback)

    def _bpe(self, tokens: list[str], unk_id: int) -> models.Model:
        """Build a BPE model that merges any two pieces forming a third, ranked by its score.

        SentencePiece breaks ties by position, so a run of identical characters merges from left to
        right. Prioritising the merge with the longer left part has the same effect.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        merges = sorted(
            (-score, -split, text[:split], text[split:])
            for text, score in scores.items()
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        )
        return models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            [(left, right) for *_, left, right in merges],
            unk_token=tokens[unk_id],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def without_dummy_prefix(model_bytes: bytes) -> bytes:
    """Return the serialised model with the dummy prefix disabled, for continuation chunks.

    Appending the setting is enough, because protobuf uses the last value of a singular field.
    """
    override = bytes([ADD_DUMMY_PREFIX << 3 | VARINT, False])
    return (
        model_bytes
        + bytes([NORMALIZER_SPEC << 3 | DELIMITED, len(override)])
        + override
    )


def _parse_piece(message: bytes) -> Piece:
    values = _parse_singular_fields(message)
    (score,) = struct.unpack("<f", values.get(SCORE, bytes(4)))
    return Piece(values[PIECE].decode(), score, values.get(TYPE, NORMAL))


def _parse_singular_fields(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _fields(message: bytes) -> dict[int, list[int | bytes]]:
    """Parse a protobuf message into lists of values keyed by field number."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == VARINT:
            value, offset = _read_varint(message, offset)
        elif wire_type in (FIXED64, DELIMITED, FIXED32):
            size = 8 if wire_type == FIXED64 else 4
            if wire_type == DELIMITED:
                size, offset = _read_varint(message, offset)
            value = message[offset : offset + size]
            offset = offset + size
        else:
            raise ValueError("This is no SentencePiece model")
        if offset > len(message):
            raise ValueError("The model is cut short")
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for offset in range(start, len(message)):
        value |= (message[offset] & 0x7F) << 7 * (offset - start)
        if message[offset] < 0x80:
            return value, offset + 1
    raise ValueError("The model is cut short")
