"""SentencePiece encoding and decoding for BPE models, matching the output of the reference library."""

from quotewatch.llm.pieces.codec import decode_pieces, encode_pieces
from quotewatch.llm.pieces.model import PieceModel

__all__ = ["PieceModel", "decode_pieces", "encode_pieces"]
