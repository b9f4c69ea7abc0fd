"""SentencePiece encoding with sampled segmentations, and lossless decoding.

Every way to cut a text into vocabulary pieces is a path through a lattice.  A
forward pass sums the weights of all paths up to each character; a backward pass
then draws one path, each with probability in proportion to its weight.  Draws
are seeded by the row's key, so a rerun gives the same pieces.

No piece holds a space after another character or a line feed beside one, so a
text's lattice falls apart into words.  The distinct words of a batch of texts are
summed, and all their occurrences drawn, as arrays.  Characters outside the
vocabulary become byte pieces.  Decoding joins the pieces' bytes and gives the text
back exactly; the SentencePiece library decodes the ids to the same text.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from armada.llm.shingles import mix
from armada.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
#: Exponent on piece probabilities: 0 draws all paths alike, large values the best.
SHARPNESS = 1.0
SEED = 31
CHARS_AT_ONCE = 400_000
SPACE = "▁"

_WORD = re.compile(r" *[^ \n]+| +|\n")
_SLOT_BITS = np.uint64(44)


def _extended(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of strings made one character longer."""
    return (hashes ^ codes) * np.uint64(0x9E3779B97F4A7C15) + (hashes >> np.uint64(29))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


class _Prefixes:
    """Hash table of everything a piece can begin with."""

    def __init__(self, pieces: dict[str, tuple[float, int]]):
        texts = sorted(pieces, key=len)
        widths = np.array([len(t) for t in texts])
        codes, first = _codes("".join(texts)).astype(np.uint64), np.cumsum(widths) - widths
        values = np.array([pieces[t][0] for t in texts])
        numbers = np.array([pieces[t][1] for t in texts], dtype=np.int64)
        rolled, found = np.zeros(len(texts), dtype=np.uint64), []
        for length in range(widths.max(initial=0)):
            longer = widths > length
            with np.errstate(over="ignore"):
                rolled[longer] = _extended(rolled[longer], codes[first[longer] + length])
            whole = widths[longer] == length + 1
            found.append((rolled[longer], np.where(whole, numbers[longer], -1), np.where(whole, values[longer], 0.0)))
        hashes, ids, weights = map(np.concatenate, zip(*found))
        order = np.lexsort((-ids, hashes))
        order = order[np.append(True, np.diff(hashes[order]) > 0)]  # one entry per string, the piece if it is one
        self.hashes, self.ids, self.weights = np.append(hashes[order], np.uint64(0)), ids[order], weights[order]
        slots = np.arange(2**20, dtype=np.uint64) << _SLOT_BITS
        self.first = np.searchsorted(self.hashes[:-1], slots)
        self.crowd = int(np.diff(np.append(self.first, len(self.ids))).max())

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Entry number of each hash, or -1."""
        at = self.first[hashes >> _SLOT_BITS]
        entry = np.where(self.hashes[at] == hashes, at, -1)
        for further in range(1, self.crowd):
            missing = np.flatnonzero(entry < 0)
            there = np.minimum(at[missing] + further, len(self.ids))
            entry[missing] = np.where(self.hashes[there] == hashes[missing], there, -1)
        return entry


class SampledCodec:
    """Encoder and decoder for one SentencePiece model, given as bytes."""

    def __init__(self, model: bytes, sharpness: float = SHARPNESS):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        scores = [processor.get_score(i) for i in ids]
        ranked = min(scores) < -1000  # merge ranks of a BPE model, read as ranks of a Zipf distribution
        self.weights: dict[str, tuple[float, int]] = {}  # piece -> log weight, id
        self.bytes_of = [b""] * len(ids)
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for i in ids:
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.bytes_of[i] = bytes([int(piece[3:5], 16)])
                self.byte_ids[self.bytes_of[i][0]] = i
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                text = piece.replace(SPACE, " ")
                if " " in text.lstrip(" ") or "\n" in text[1:] or "\n" in text[:-1]:
                    raise ValueError(f"piece {piece!r} crosses a word boundary")
                self.weights[text] = (sharpness * (-math.log(2 - scores[i]) if ranked else scores[i]), i)
                self.bytes_of[i] = text.encode()
        self.byte_weight = min((w for w, _ in self.weights.values()), default=0.0)
        self.prefixes = _Prefixes(self.weights)

    def _matches(self, codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, end (its last character), log weight and id of every piece in
        the words; ``left`` counts the characters from each to its word's end.
        A character that is no piece itself gets minus one minus its code."""
        starts, ends, weights, ids = [], [], [], []
        at, hashes = np.arange(len(codes)), np.zeros(len(codes), dtype=np.uint64)
        length = 0
        while len(at):
            with np.errstate(over="ignore"):
                hashes = _extended(hashes, codes[at + length].astype(np.uint64))
            entry = self.prefixes.find(hashes)
            piece = np.where(entry >= 0, self.prefixes.ids[entry], -1)
            whole = piece >= 0
            if length == 0:
                alone = at[~whole]
                starts, ends = [alone], [alone]
                weights, ids = [np.full(len(alone), self.byte_weight)], [-1 - codes[alone].astype(np.int64)]
            starts.append(at[whole])
            ends.append(at[whole] + length)
            weights.append(self.prefixes.weights[entry[whole]])
            ids.append(piece[whole])
            length += 1
            going = (entry >= 0) & (left[at] > length)
            at, hashes = at[going], hashes[going]
        return tuple(map(np.concatenate, (starts, ends, weights, ids)))

    def _lattice(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward sums over the lattices of all words at once.

        A node is a character of the joined words.  Each piece that ends there
        is an entry with the upper bound of its share of the chance, added to
        the node's number; where the path goes on (-1: at the word's start); and
        its id.
        """
        codes = _codes("".join(words))
        sizes = np.array([len(w) for w in words])
        last = np.cumsum(sizes)
        offset = np.arange(len(codes)) - np.repeat(last - sizes, sizes)
        starts, ends, weights, ids = self._matches(codes, np.repeat(sizes, sizes) - offset)
        sums = np.full(len(codes) + 1, -np.inf)  # log sum of the paths up to and with a character
        sums[-1] = 0.0
        before = np.where(offset[starts] == 0, -1, starts - 1)
        column = offset[starts].astype(np.min_scalar_type(offset.max(initial=0)))  # short numbers sort faster
        order = np.argsort(column, kind="stable")
        cuts = np.searchsorted(column[order], np.arange(offset.max(initial=0) + 2))
        for a, b in zip(cuts[:-1], cuts[1:]):
            part = order[a:b]
            weights[part] += sums[before[part]]
            sums[ends[part]] = np.logaddexp(sums[ends[part]], weights[part])
        order = np.argsort(ends, kind="stable")
        ends = ends[order]
        share = np.cumsum(np.exp(weights[order] - sums[ends]))
        final = np.append(ends[1:] != ends[:-1], True)
        share[final] = ends[final] + 1.0
        return share, before[order], ids[order]

    def encode(self, texts: list[str | None], keys: list, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
        """Sampled piece ids of all texts in a row, and where each text's begin.

        The second array has one more entry than there are texts.  Null and
        empty texts have no pieces.
        """
        split = [_WORD.findall(" " + text) if text else [] for text in texts]
        counts = np.array([len(words) for words in split], dtype=np.int64)
        first = np.concatenate(([0], np.cumsum(counts)))
        if not first[-1]:
            return np.empty(0, dtype=np.int32), first
        number = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(split)))}
        bounds, goes_on, ids = self._lattice(list(number))
        end_of = np.cumsum([len(w) for w in number]) - 1
        node = end_of[np.fromiter(map(number.__getitem__, chain.from_iterable(split)), dtype=np.int64, count=first[-1])]
        seeds = [int.from_bytes(hashlib.blake2b(f"{seed}/{key}".encode(), digest_size=8).digest()) for key in keys]
        word = np.arange(len(node))
        lengths, drawn = np.zeros(len(node), dtype=np.int64), []
        with np.errstate(over="ignore"):
            stream = mix(np.repeat(np.array(seeds, dtype=np.uint64), counts) + (word - np.repeat(first[:-1], counts)).astype(np.uint64))
            while len(word):
                stream = mix(stream + np.uint64(0x9E3779B97F4A7C15))
                # 28 random bits after a node number below 2**25 are exact: no draw rounds up to the next node.
                pick = np.searchsorted(bounds, node + (stream >> np.uint64(36)) * 2.0**-28, side="right")
                drawn.append((word, ids[pick]))
                lengths[word] += 1
                node = goes_on[pick]
                more = node >= 0
                node, word, stream = node[more], word[more], stream[more]
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        pieces = np.zeros(offsets[-1], dtype=np.int64)
        for step, (word, piece) in enumerate(drawn):
            pieces[offsets[word + 1] - 1 - step] = piece
        return self._with_bytes(pieces, offsets[first])

    def _with_bytes(self, pieces: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write characters outside the vocabulary as byte pieces."""
        foreign = pieces < 0
        raw = [chr(-1 - code).encode("utf-8", "surrogatepass") for code in pieces[foreign].tolist()]
        widths = np.ones(len(pieces), dtype=np.int64)
        widths[foreign] = [len(x) for x in raw]
        out = np.repeat(pieces, widths)
        out[out < 0] = self.byte_ids[np.frombuffer(b"".join(raw), dtype=np.uint8)]
        return out.astype(np.int32), np.concatenate(([0], np.cumsum(widths)))[starts]

    def decode(self, ids: list[int]) -> str:
        """The text that ``encode`` was given."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; by default from the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


_codecs: dict[tuple[int, float], SampledCodec] = {}


def _codec(model: bytes, sharpness: float) -> SampledCodec:
    key = (hash(model), sharpness)
    if key not in _codecs:
        _codecs[key] = SampledCodec(model, sharpness)
    return _codecs[key]


def encode_documents(documents: DataFrame, model: bytes, sharpness: float = SHARPNESS, seed: int = SEED, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace ``text`` by ``pieces``, its sampled ids, and ``lossless``.

    ``lossless`` says that decoding gives the text back.  Null text has null
    pieces, empty text has none; rows with equal key and text get equal pieces.
    Other columns pass through; those named like results are replaced.
    """
    documents = documents.select(*[c for c in documents.columns if c not in (text, "pieces", "lossless")], text)
    at_key = documents.columns.index(key)
    schema = StructType([*documents.schema.fields[:-1], StructField("pieces", ArrayType(IntegerType())), StructField("lossless", BooleanType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model, sharpness)
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                sizes = pc.cumulative_sum(pc.fill_null(pc.utf8_length(batch.column(batch.num_columns - 1).slice(at)), 0)).to_numpy()
                part = batch.slice(at, max(1, int(np.searchsorted(sizes, CHARS_AT_ONCE))))
                at += part.num_rows
                texts = part.column(part.num_columns - 1).to_pylist()
                pieces, starts = codec.encode(texts, part.column(at_key).to_pylist(), seed)
                ids = pieces.tolist()
                same = [not t or codec.decode(ids[a:b]) == t for t, a, b in zip(texts, starts[:-1], starts[1:])]
                missing = pa.array([t is None for t in texts] + [False])
                lists = pa.ListArray.from_arrays(pc.if_else(missing, None, pa.array(starts, pa.int32())), pa.array(pieces))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists, pa.array(same, pa.bool_())], names=schema.names)

    return documents.mapInArrow(encode, schema)


def pieces_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled pieces of every document."""
    return encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), read_model())
