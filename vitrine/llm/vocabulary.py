"""Reading a public SentencePiece model file."""

from __future__ import annotations

import os

from sentencepiece import sentencepiece_model_pb2

#: The character that stands for a space in pieces.
SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def read_model(path: str) -> sentencepiece_model_pb2.ModelProto:
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    return model


def plain_pieces(path: str) -> list[str]:
    """The pieces that stand for text, without control symbols and single bytes."""
    return [p.piece for p in read_model(path).pieces if p.type in (p.NORMAL, p.USER_DEFINED)]
