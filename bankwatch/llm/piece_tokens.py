"""Encoding texts into the pieces of a byte-pair vocabulary, and decoding them, without replaying all merges.

A sequence of pieces is what the merges of a text give exactly when every two neighbours in it are
what the merges of these two alone give: the first merge across any border would also happen in the
pair beside it. So every prefix of a text ends in one certain piece. It is found among the pieces that an
automaton matches there: the one compatible with the last piece of the prefix before it. The ids are
then read off from the end. Work grows with the text's length, also for text without a blank.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import os
import re
from itertools import chain, groupby

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from bankwatch.llm.texts import documents, per_text

# How the vocabulary writes a blank.
BLANK = "▁"
# A worker forgets its known words and pairs beyond these many, which bounds its memory.
KNOWN_WORDS = 500_000
KNOWN_PAIRS = 250_000
# Longer words are encoded each time.
LONGEST_KNOWN = 64
# The score of a merge that does not exist.
NEVER = float("-inf")

# Words are encoded one by one: Latin letters, or other characters, with the blanks before them.
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏḀ-ỿ"
_WORD = re.compile(f"{BLANK}*[{_LATIN}]+|{BLANK}*[^{BLANK}{_LATIN}]+|{BLANK}+")


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    """One replacement character for each byte that is not part of a character."""
    return "�" * (error.end - error.start), error.end


codecs.register_error("bankwatch-each-byte", _each_byte)


class PieceVocabulary(dict):
    """Ids of texts, and texts of ids; as a dictionary, the ids of the words met so far.

    Reads models of the kind that merges pairs, writes unknown characters as bytes and leaves the text
    as it is but for a blank put before it; others raise an error.
    """

    def __init__(self, model: str):
        super().__init__()
        spec = sentencepiece_model_pb2.ModelProto()
        with open(model, "rb") as file:
            spec.ParseFromString(file.read())
        kinds = spec.SentencePiece
        normalizer = spec.normalizer_spec
        if (spec.trainer_spec.model_type != spec.trainer_spec.BPE or not spec.trainer_spec.byte_fallback
                or normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
                or not (normalizer.add_dummy_prefix and normalizer.escape_whitespaces)
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in spec.pieces)):
            raise ValueError(f"{model} needs normalization or pieces that are not supported")
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        self.scores = {p.piece: p.score for p in spec.pieces if p.type == kinds.NORMAL}
        if not all(map(_WORD.fullmatch, self.ids)):
            raise ValueError(f"{model} has pieces that span words")
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        # What each id stands for in a decoded text; control ids stand for nothing.
        self.surfaces = [p.piece.replace(BLANK, " ").encode() if p.type == kinds.NORMAL
                         else bytes([int(p.piece[1:-1], 16)]) if p.type == kinds.BYTE
                         else spec.trainer_spec.unk_surface.encode() if p.type == kinds.UNKNOWN else b""
                         for p in spec.pieces]
        self.starts_blank = {i for piece, i in self.ids.items() if piece.startswith(BLANK)}
        self.controls = {i for i, p in enumerate(spec.pieces) if p.type == kinds.CONTROL}
        self.compatible = functools.lru_cache(KNOWN_PAIRS)(self._compatible)
        self.matches = ahocorasick.Automaton()
        # The merges that make each piece: their scores, and the first and the last part that each leaves.
        self.steps = {}
        for piece in self.ids:
            steps = self.merges(piece)
            if not steps or steps[-1][1] == piece:
                self.matches.add_word(piece, piece)
                self.steps[piece] = steps
        self.matches.make_automaton()

    def merges(self, text: str) -> list[tuple[float, str, str]]:
        """Merge the parts of a short text, the best score first, of equal ones the leftmost."""
        parts, steps = list(text), []
        while scored := [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]:
            score, i = min(scored)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            steps.append((-score, parts[0], parts[-1]))
        return steps

    def _compatible(self, left: str, right: str) -> bool:
        """Whether no merge across the border comes before the merges that make the two pieces, or after them."""
        ends, begins = self.steps.get(left, ()), self.steps.get(right, ())
        end, begin, i, j = left[-1], right[0], 0, 0
        while True:
            a = ends[i][0] if i < len(ends) else NEVER
            b = begins[j][0] if j < len(begins) else NEVER
            across = self.scores.get(end + begin, NEVER)
            if across > a and across >= b and across != NEVER:
                return False
            if a == b == NEVER:
                return True
            if a >= b:
                end, i = ends[i][2], i + 1
            else:
                begin, j = begins[j][1], j + 1

    def pieces(self, word: str) -> list[str]:
        """The pieces of a word: the last one of each prefix first, then back from the end."""
        last, compatible = [""] * len(word), self.compatible
        for end, piece in self.matches.iter(word):
            if not last[end]:
                before = end - len(piece)
                # A character that no piece ends with stands alone.
                if before < 0 or compatible(last[before] or word[before], piece):
                    last[end] = piece
        found, end = [], len(word)
        while end:
            found.append(last[end - 1] or word[end - 1])
            end -= len(found[-1])
        return found[::-1]

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = []
        for piece in self.pieces(word):
            known = self.ids.get(piece)
            ids.extend([known] if known is not None else [self.bytes[b] for b in piece.encode()])
        if len(word) <= LONGEST_KNOWN:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = tuple(ids)
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """The ids of a text, without ids for its begin and end. No piece, and so no merge, reaches beyond a word."""
        if not text:
            return []
        return list(chain.from_iterable(map(self.__getitem__, _WORD.findall(BLANK + text.replace(" ", BLANK)))))

    def decode(self, ids: list[int]) -> str:
        """The text of any ids; bytes that form no character become replacement characters."""
        # Bytes on both sides of a control id do not form a character.
        runs = [ids] if self.controls.isdisjoint(ids) else [
            list(run) for control, run in groupby(ids, self.controls.__contains__) if not control]
        text = "".join(b"".join(map(self.surfaces.__getitem__, run)).decode("utf-8", "bankwatch-each-byte") for run in runs)
        return text[1:] if ids and runs and runs[0][0] in self.starts_blank else text


@functools.cache
def piece_vocabulary(model: str) -> PieceVocabulary:
    """The vocabulary of this process; a worker that runs several tasks keeps the words it knows."""
    return PieceVocabulary(model)


def encode_texts(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``ids``, the piece ids of each text; NULL and empty texts have none. Repeated rows are encoded each."""
    return per_text(docs, lambda: lambda text: (piece_vocabulary(model).encode(text),), "ids array<int>", id_column, text_column)


def decode_ids(encoded: DataFrame, model: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """``text``, what the ids of each row stand for; NULL ids give an empty text."""
    joined = encoded.selectExpr(f"`{id_column}`", f"array_join(`{ids_column}`, ' ') AS ids")
    return per_text(joined, lambda: lambda ids: (piece_vocabulary(model).decode(list(map(int, ids.split()))),),
                    "text string", id_column, "ids")


def _round_trip(model: str):
    vocabulary = piece_vocabulary(model)
    decimal = [str(i) for i in range(len(vocabulary.surfaces))]

    def digests(text: str) -> tuple[int, str, str]:
        ids = vocabulary.encode(text)
        return (len(ids), hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest(),
                hashlib.sha256(vocabulary.decode(ids).encode()).hexdigest())

    return digests


def round_trips(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode each text and decode it again: ``n_tokens`` and the digests of the ids and of the decoded text.

    NULL counts as an empty text, which has no ids. Repeated rows each give a row.
    """
    return per_text(docs, lambda: _round_trip(model), "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
                    id_column, text_column)


def default_model() -> str:
    """A piece vocabulary in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Token counts and digests of ``documents``, encoded and decoded."""
    return round_trips(documents(spark, folder), model or default_model())
