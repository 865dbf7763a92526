"""Token ids of texts under a byte-pair vocabulary of pieces, and back.

Merging all pairs of a long text in order of their scores needs a priority
queue over the whole text. The same ids come from a search from left to right:
take the longest piece that begins here, and keep it if merging it together
with the piece before gives exactly these two again. If no piece fits, go one
piece back and try a shorter one. A text has one sequence of pieces in which
all neighbours fit, and so has each of its beginnings; a place where the search
has failed is therefore never passed again, and the time grows with the text.
"""

from __future__ import annotations

import hashlib
import os
import re
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.text_blocks import read_documents, text_blocks

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
NEVER = float("-inf")
# Chunks up to this many characters are kept with their ids, at most so many of them.
KEPT_SIZE = 64
KEPT_CHUNKS = 500_000
KEPT_PAIRS = 500_000


class Pieces:
    """Pieces, ids and merge scores from the bytes of a model file.

    The model must be a byte-pair one that leaves the text as it is, puts a
    space before it and writes unknown characters as bytes.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as schema

        proto = schema.ModelProto.FromString(model)
        kinds, rules = schema.ModelProto.SentencePiece, proto.normalizer_spec
        known_kinds = {kinds.NORMAL, kinds.BYTE, kinds.CONTROL, kinds.UNKNOWN}
        if (proto.trainer_spec.model_type != schema.TrainerSpec.BPE or not proto.trainer_spec.byte_fallback
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or {p.type for p in proto.pieces} - known_kinds):
            raise ValueError("needs a byte-pair model with byte fallback and without normalisation")
        normal = [(p.piece, i, p.score) for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL]
        self.ids = {piece: i for piece, i, _ in normal}
        self.scores = {piece: score for piece, _, score in normal if len(piece) > 1}
        byte_ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self.byte_ids = [byte_ids[f"<0x{b:02X}>"] for b in range(256)]
        self.shown = [p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL
                      else proto.trainer_spec.unk_surface.encode() if p.type == kinds.UNKNOWN else b""
                      for p in proto.pieces]
        for b, i in enumerate(self.byte_ids):
            self.shown[i] = bytes([b])
        self.shorter = {piece: next(piece[:n] for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in self.ids)
                        for piece in self.scores}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in self.ids:
            self.automaton.add_word(piece)
        self.automaton.make_automaton()
        # Two characters that are neighbours in no piece are never merged: the text can be cut between them.
        self.neighbours = {piece[i:i + 2] for piece in self.scores for i in range(len(piece) - 1)}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.scores):
            self.chunk = re.compile(".+", re.DOTALL)
        else:
            alone = "".join(c for c in "\t\n\v\f\r" if not any(c in piece for piece in self.scores))
            self.chunk = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|[{alone}]" if alone else ""))

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text: its characters, of which the neighbours
        with the highest score (of equals the first) are merged until none have one."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == NEVER:
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts


class PieceEncoder:
    """Turns texts into ids and back. The ids of short chunks are kept for the next texts."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.known: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def _fits(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces stay as they are when merged anew."""
        if len(self.pairs) >= KEPT_PAIRS:
            self.pairs.clear()
        fits = self.pairs[left, right] = self.pieces.merge(left + right) == ([left, right] if left else [right])
        return fits

    def split(self, text: str) -> list[str]:
        """The pieces of a text in which spaces are already written as such."""
        size = len(text)
        longest = [1] * (size + 1)
        for end, n in self.pieces.automaton.iter(text):
            longest[end - n + 1] = n
        failed = bytearray(size // 8 + 1)
        known, shorter = self.pairs.get, self.pieces.shorter
        found, last = [], ""
        at, piece = 0, text[:longest[0]]
        while at < size:
            end = at + len(piece)
            fits = not failed[end >> 3] >> (end & 7) & 1
            if fits:
                fits = known((last, piece))
                if fits is None:
                    fits = self._fits(last, piece)
            if fits:
                found.append(piece)
                at, last, piece = end, piece, text[end:end + longest[end]]
            elif len(piece) > 1:
                piece = shorter[piece]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at -= len(piece)
                last = found[-1] if found else ""
        return found

    def _ids(self, text: str) -> tuple[int, ...]:
        ids: list[int] = []
        for piece in self.split(text):
            i = self.pieces.ids.get(piece)
            if i is None:
                ids += [self.pieces.byte_ids[b] for b in piece.encode("utf-8", "replace")]
            else:
                ids.append(i)
        return tuple(ids)

    def _new_chunk(self, chunk: str) -> tuple[int, ...]:
        """The ids of a chunk, by way of the parts whose characters can merge."""
        if len(chunk) > KEPT_SIZE:
            return self._ids(chunk)
        if len(self.known) >= KEPT_CHUNKS:
            self.known.clear()
        neighbours = self.pieces.neighbours
        cuts = [i for i in range(1, len(chunk)) if chunk[i - 1:i + 1] not in neighbours]
        ids: tuple[int, ...] = ()
        for a, b in zip([0, *cuts], [*cuts, len(chunk)]):
            part = chunk[a:b]
            found = self.known.get(part)
            if found is None:
                found = self.known[part] = self._ids(part)
            ids += found
        self.known[chunk] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """The ids of a text."""
        if not text:
            return []
        known, new = self.known.get, self._new_chunk
        chunks = self.pieces.chunk.findall(SPACE + text.replace(" ", SPACE))
        return list(chain.from_iterable([known(c) or new(c) for c in chunks]))

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space put before it. Each byte that
        belongs to no character becomes U+FFFD."""
        shown = self.pieces.shown
        data = b"".join(map(shown.__getitem__, ids))
        if data[:1] == b" " and next(i for i in ids if shown[i]) != self.pieces.byte_ids[32]:
            data = data[1:]
        try:
            return data.decode()
        except UnicodeDecodeError:
            return re.sub("[\udc80-\udcff]", "\ufffd", data.decode("utf-8", "surrogateescape"))


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                  with_digests: bool = False) -> DataFrame:
    """Token ids of every whole text under the piece vocabulary of a model file.

    A null text counts as empty and has no ids. The names of control pieces are
    ordinary text. Repeated rows are encoded each, other columns are left out.
    Returns the id, ``n_tokens`` and ``token_ids``, or with ``with_digests``
    instead of the ids their ``ids_sha256`` (decimal, joined by commas) and the
    ``decoded_sha256`` of the text that they decode to.
    """
    with open(model_path, "rb") as file:
        # A Python worker keeps what it was sent, so its next tasks know the chunks of the ones before.
        shared = docs.sparkSession.sparkContext.broadcast(PieceEncoder(Pieces(file.read())))
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def encode(batches):
        encoder = shared.value
        for batch in batches:
            for part, texts in text_blocks(batch, "text"):
                ids = [encoder.encode(t) for t in texts]
                sizes = pa.array([len(i) for i in ids], pa.int64())
                if with_digests:
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id"), sizes, pa.array([digest(",".join(map(str, i))) for i in ids]),
                         pa.array([digest(encoder.decode(i)) for i in ids])],
                        names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])
                else:
                    yield pa.RecordBatch.from_arrays([part.column("id"), sizes, pa.array(ids, pa.list_(pa.int32()))],
                                                     names=["id", "n_tokens", "token_ids"])

    rest = "ids_sha256 string, decoded_sha256 string" if with_digests else "token_ids array<int>"
    found = plain.mapInArrow(encode, f"id {dict(plain.dtypes)['id']}, n_tokens long, {rest}")
    return found.withColumnRenamed("id", id_col)


def documents_in_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length and digests of every document's piece ids and decoded text."""
    return encode_pieces(read_documents(spark, base_dir), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY),
                         with_digests=True)
