"""SentencePiece BPE encoding by backtracking, and decoding, of whole texts.

Merging the pieces of a text in order of their score always ends in the one
sequence in which every two neighbours are *compatible*: merging their joined
text again gives the same two pieces. So the sequence can be searched for
instead of merged: an Aho-Corasick automaton lists the pieces starting at each
position, the longest piece compatible with its left neighbour is taken, and a
position from which no piece leads on is marked in a bit field and never tried
again. The work is linear in the text, however long a text without spaces is.

A piece never reaches over the end of a word (the vocabulary is checked for
this), so texts are encoded in units of leading spaces and one word, and the
ids of units seen lately are kept.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from bokslut.llm.texts import id_and_text, small_batches

SPACE = "▁"  # how pieces write a space
NEVER = float("-inf")  # the score of a merge that does not exist


@dataclass(frozen=True)
class Vocabulary:
    """Pieces of a BPE model: text and score by id, ids of bytes, and the end id."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    unknown_id: int
    end_id: int
    size: int


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model file.

    The model must add a space before the text and keep all white space
    (``ValueError`` if it does not), as models for causal language models do.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    probe = "  a  b \n"
    if model.decode(model.encode(probe)) != probe or model.encode("a") != model.encode("a" + SPACE)[:1]:
        raise ValueError(f"{model_file}: only models that keep white space and add a leading space are supported")
    ids = range(model.get_piece_size())
    special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
    in_bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if any(not model.is_byte(i) for i in in_bytes):
        raise ValueError(f"{model_file}: only models with byte fallback are supported")
    return Vocabulary({model.id_to_piece(i): (i, model.get_score(i)) for i in ids if i not in special},
                      tuple(in_bytes), model.unk_id(), model.eos_id(), len(ids))


class Remembered(dict):
    """A dictionary that computes a missing value from its key and keeps it."""

    def __init__(self, compute: Callable[[str], str]):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> str:
        self[key] = value = self.compute(key)
        return value


class Codec:
    """Encodes and decodes texts; ``kept`` bounds the units and pieces remembered."""

    def __init__(self, vocabulary: Vocabulary, kept: int = 400_000):
        self.vocabulary, self.kept = vocabulary, kept
        self.scores = {piece: score for piece, (_, score) in vocabulary.pieces.items()}
        self.ids = {piece: str(i) for piece, (i, _) in vocabulary.pieces.items()}
        self.automaton = ahocorasick.Automaton()
        for piece in self.scores:
            if len(piece) > 1:
                self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.histories: dict[str, tuple[bool, list[tuple[float, str, str]]]] = {}
        self.units = Remembered(self.unit_ids)
        longer = [p for p in self.scores if len(p) > 1]
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in longer):
            self.split = re.compile("(?s).+").findall
        elif any("\n" in p for p in longer):
            self.split = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+").findall
        else:
            self.split = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n").findall
        self.texts = {str(i): piece.replace(SPACE, " ").encode() for piece, (i, _) in vocabulary.pieces.items()}
        self.texts |= {str(i): bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
        self.texts |= {str(i): b"" for i in range(vocabulary.size) if str(i) not in self.texts}

    def merges(self, piece: str) -> tuple[bool, list[tuple[float, str, str]]]:
        """Merge a piece from its characters: best pair first, leftmost among equals.

        Returns whether the piece results, and for each state on the way the
        score of the next merge and the symbols then at the left and right end.
        """
        known = self.histories.get(piece)
        if known is not None:
            return known
        parts, states = list(piece), []
        while True:
            best, at = NEVER, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1], NEVER)
                if score > best:
                    best, at = score, i
            states.append((best, parts[0], parts[-1]))
            if at < 0:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(self.histories) >= self.kept:
            self.histories.clear()
        self.histories[piece] = known = len(parts) == 1, states
        return known

    def compatible(self, left: str, right: str) -> bool:
        """Whether two pieces side by side stay as they are when merged anew.

        Both are merged again from their characters, side by side in order of
        score; they stay unless joining the symbols that meet between them is
        at some time the best merge.
        """
        whole, b = self.merges(right)
        if not left or not whole:
            return whole
        a = self.merges(left)[1]
        i = j = 0
        while True:
            next_left, _, x = a[i]
            next_right, y, _ = b[j]
            across = self.scores.get(x + y, NEVER)
            if across > next_left and across >= next_right and across > NEVER:
                return False
            if next_left >= next_right:
                if next_left == NEVER:
                    return True
                i += 1
            else:
                j += 1

    def pieces(self, text: str) -> list[str]:
        """The pieces of a unit, found by backtracking."""
        size, pairs = len(text), self.pairs
        ends: list[list[int]] = [[i] for i in range(1, size + 1)]  # a character may stand alone
        for last, length in self.automaton.iter(text):
            ends[last + 1 - length].append(last + 1)
        out = [""]
        failed, start = 0, 0
        while start < size:
            left, options = out[-1], ends[start]
            while options:
                end = options.pop()
                if failed >> end & 1:
                    continue
                piece = text[start:end]
                fits = pairs.get((left, piece))
                if fits is None:
                    if len(pairs) >= self.kept:
                        pairs.clear()
                    fits = pairs[left, piece] = self.compatible(left, piece)
                if fits:
                    out.append(piece)
                    start = end
                    break
            else:
                failed |= 1 << start
                start -= len(out.pop())
        return out[1:]

    def unit_ids(self, text: str) -> str:
        ids: list[str] = []
        for piece in self.pieces(text):
            known = self.ids.get(piece)
            if known is None:
                ids.extend(str(self.vocabulary.byte_ids[b]) for b in piece.encode("utf-8", "replace"))
            else:
                ids.append(known)
        return " ".join(ids)

    def encode(self, text: str) -> str:
        """Ids in decimal, separated by spaces, with the end id last; an empty text has only that."""
        end = str(self.vocabulary.end_id)
        if not text:
            return end
        if len(self.units) >= self.kept:
            self.units.clear()
        units = self.split(SPACE + text.replace(" ", SPACE))
        return " ".join([*map(self.units.__getitem__, units), end])

    def decode(self, ids: str) -> str:
        """The text of ids in decimal; control ids have none, and the leading space goes."""
        out = b"".join(map(self.texts.__getitem__, ids.split()))
        return out.removeprefix(b" ").decode("utf-8", "replace")


ENCODED = "doc_id long, n_tokens long, token_ids string, decoded string"


def encode_and_decode(docs: DataFrame, model_file: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, number of ids, ids in decimal text, and the text they decode to.

    A null or empty text has the end id alone and decodes to an empty text. Rows
    with repeated or null ids stay rows of their own; an empty table gives no
    rows; other columns are not read. The vocabulary is read where the job is
    started and travels with it, so executors need no model file.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary.value)
        for batch in small_batches(batches, max_bytes=2_000_000):
            encoded = [codec.encode(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([x.count(" ") + 1 for x in encoded], pa.int64()), pa.array(encoded),
                pa.array([codec.decode(x) for x in encoded], pa.string())],
                names=["doc_id", "n_tokens", "token_ids", "decoded"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, ENCODED)
