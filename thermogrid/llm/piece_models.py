"""Parse a SentencePiece model file and build an equivalent tokenizer with the `tokenizers` library."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Enum values from the SentencePiece protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


@dataclass(frozen=True)
class PieceModel:
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @property
    def stops_at_spaces(self) -> bool:
        """Whether encoding each word separately yields the same token IDs as encoding the full text."""
        spans_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        return (
            self.dummy_prefix
            and not spans_words
            and (self.squeeze_spaces or not self.character_map)
        )


def parse_model(model_proto: bytes) -> PieceModel:
    """Parse the pieces (field 1), trainer spec (2) and normalizer spec (3), applying the schema's defaults."""
    fields = list(_iter_protobuf_fields(model_proto))
    pieces = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == 1
    ]
    trainer, normalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (2, 3)
    )
    algorithm = trainer.get(3, UNIGRAM)
    space_as_suffix = trainer.get(24, 0)
    escape_spaces = normalizer.get(5, 1)
    if (
        not pieces
        or algorithm not in (UNIGRAM, BPE)
        or space_as_suffix
        or not escape_spaces
    ):
        raise ValueError(
            "Only unigram and BPE models that mark the starts of words are supported."
        )
    return PieceModel(
        pieces=[piece[1].decode() for piece in pieces],
        scores=[struct.unpack("<f", piece.get(2, bytes(4)))[0] for piece in pieces],
        kinds=[piece.get(3, NORMAL) for piece in pieces],
        algorithm=algorithm,
        byte_fallback=bool(trainer.get(35, 0)),
        unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
        character_map=normalizer.get(2, b""),
        dummy_prefix=bool(normalizer.get(3, 1)),
        squeeze_spaces=bool(normalizer.get(4, 1)),
    )


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a tokenizer with the model's IDs. The decoder keeps the dummy prefix so it can decode text fragments."""
    tokens = [
        _escape_piece_name(model, piece, kind)
        for piece, kind in zip(model.pieces, model.kinds)
    ]
    if model.algorithm == UNIGRAM:
        vocab = list(zip(tokens, model.scores))
        tokenizer = Tokenizer(
            models.Unigram(vocab, model.kinds.index(UNKNOWN), model.byte_fallback)
        )
        # Literal text such as `<0x41>` must not match the corresponding byte piece.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(
            Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
        )
    else:
        tokenizer = Tokenizer(_build_bpe_model(model, tokens))
    steps = (
        [normalizers.Precompiled(model.character_map)] if model.character_map else []
    )
    if model.squeeze_spaces:
        steps += [
            normalizers.Replace(Regex(" {2,}"), " "),
            normalizers.Replace(Regex(r"\A | \z"), ""),
        ]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(SPACE_MARKER))
    tokenizer.normalizer = normalizers.Sequence(
        [*steps, normalizers.Replace(" ", SPACE_MARKER)]
    )
    tokenizer.decoder = decoders.Sequence(
        [decoders.Metaspace(SPACE_MARKER, "never"), decoders.ByteFallback()]
    )
    return tokenizer


def _escape_piece_name(model: PieceModel, piece: str, kind: int) -> str:
    """Escape special pieces such as `<s>` with a space so they never match normalized text, which has no spaces."""
    if kind == UNKNOWN:
        return model.unknown_surface
    return f" {piece}" if kind == CONTROL else piece


def _build_bpe_model(model: PieceModel, tokens: list[str]) -> models.Model:
    """Build a BPE model from every valid merge of two pieces, ranked by the merged piece's score.

    SentencePiece breaks ties by merging leftmost first; ranking longer left parts first is equivalent.
    """
    scores = {
        piece: score
        for piece, score, kind in zip(model.pieces, model.scores, model.kinds)
        if kind == NORMAL
    }
    splits = (
        (piece[:pos], piece[pos:]) for piece in scores for pos in range(1, len(piece))
    )
    merges = [
        (left, right) for left, right in splits if left in scores and right in scores
    ]
    merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
    vocab = {token: token_id for token_id, token in enumerate(tokens)}
    return models.BPE(
        vocab,
        merges,
        unk_token=model.unknown_surface,
        fuse_unk=True,
        byte_fallback=model.byte_fallback,
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), pos)
            )
            if size is None or pos + size > len(message):
                raise ValueError("The model file is damaged.")
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for pos in range(start, len(message)):
        value |= (message[pos] & 0x7F) << 7 * (pos - start)
        if message[pos] < 0x80:
            return value, pos + 1
    raise ValueError("The model file is damaged.")
