"""Pack tokenised documents into fixed-length training sequences, similar documents together.

Every document is a vector of hashed token counts, projected to a few dimensions
and placed on a Hilbert curve, which keeps neighbours in space close on the line.
The documents are sorted by ranges of their place on the curve, and each range is
cut into sequences from one end to the other. The rest at the end of a range goes
into sequences whose lengths are powers of two, so nothing is padded.

Texts are tokenised once; their ids are stored with the curve's key, and the sort
reads those files.

Defined results: null and empty texts are a document of one end token; equal rows
are packed each for itself; documents at the same place of the curve are ordered
by a hash, which also lets a large group of copies be dealt to several ranges.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_audit.llm.common import stored
from parcel_audit.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
DIMENSIONS = 4
BITS = 12                  # of each coordinate
CHUNK_CHARACTERS = 2_000_000
# How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONGEST_SPACE = 500_000
BLANK = re.compile(rf"\s{{{LONGEST_SPACE}}}")
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class TextEncoder:
    """Token ids of texts as bytes, for a byte-level tokenizer whose ids follow the order of its merges.

    Such a vocabulary is also one of byte strings with ranks, which ``tiktoken``
    encodes several times as fast as ``tokenizers`` with the same result.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or "(?!)")      # these have ids of their own
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        byte_of = {sign: byte for byte, sign in enumerate(byte_signs())}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items()}
        self.fast = Encoding("by-rank", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        # special tokens, and white space that is too long for the fast one's pattern
        if self.special.search(text) or len(text) > LONGEST_SPACE and BLANK.search(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self.fast.encode_ordinary(text)
        return np.array(ids, self.kind).tobytes()


def byte_signs() -> list[str]:
    """The character that byte-level vocabularies write for each byte: its own if visible, else the next from 256 on."""
    hidden = count(256)
    return [chr(b if 33 <= b <= 126 or b > 160 and b != 173 else next(hidden)) for b in range(256)]


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder for all tasks of a worker process."""
    return TextEncoder(tokenizer_json)


def hilbert_key(places: np.ndarray, bits: int) -> np.ndarray:
    """Distance along the Hilbert curve of points with whole coordinates below ``2 ** bits``.

    From the highest bit down, the cell's coordinates are turned into the frame of
    its parent: swapped with the first axis where their bit is 0, mirrored where
    it is 1. A Gray code then numbers the cells.
    """
    x = places.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            mirrored = (axis >> bit & 1).astype(bool)
            swap = np.where(mirrored, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(mirrored, low, swap)
            axis ^= swap
    key = np.zeros(x.shape[1], np.int64)
    parity = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            parity ^= axis >> bit & 1
            key = key << 1 | parity
    return key


def _curve_places(vocabulary: int):
    """A function from token ids to a point: the direction of the projected token counts."""
    signs = np.random.default_rng(0).standard_normal((vocabulary, DIMENSIONS)).astype(np.float32)

    def place(ids: np.ndarray) -> np.ndarray:
        sums = np.zeros(DIMENSIONS)
        for at in range(0, len(ids), 1 << 16):
            sums += signs[ids[at:at + (1 << 16)]].sum(axis=0)
        return (sums / (np.sqrt(sums @ sums) or 1) + 1) / 2 * ((1 << BITS) - 1)
    return place


def tokenised(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, place, tie, ids``: each text's token ids with the end token, and its place on the curve."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(shared.value)
        place = _curve_places(encoder.tokenizer.get_vocab_size())
        end = np.array([END_ID], encoder.kind).tobytes()
        for batch in batches:
            part = batch["text"].str.len().cumsum() // CHUNK_CHARACTERS
            for _, some in batch.groupby(part):
                ids = [encoder.encode(text) + end for text in some["text"]]
                points = np.stack([place(np.frombuffer(x, encoder.kind)) for x in ids])
                yield pd.DataFrame({"doc_id": some["doc_id"], "place": hilbert_key(points, BITS), "tie": some["tie"],
                                    "ids": ids, "width": encoder.kind.itemsize})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id").alias("tie"))
    return texts.mapInPandas(run, "doc_id long, place long, tie long, ids binary, width int")


def _cut(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Cut a stream of documents into sequences of ``size`` tokens; the rest into powers of two."""
    sequence = TaskContext.get().partitionId() << 36
    waiting: list[tuple] = []   # pieces of the open sequence: doc_id, start, ids, tokens of the document
    held = 0

    def close(pieces: list[tuple], number: int) -> list[tuple]:
        rows, offset = [], 0
        for doc_id, start, ids, tokens in pieces:
            rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), tokens, number, offset))
            offset += len(ids)
        return rows

    def table(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
        return out.astype({"doc_id": "Int64"})

    for batch in batches:
        rows = []
        for doc_id, packed, width in zip(batch["doc_id"], batch["ids"], batch["width"]):
            ids, at = np.frombuffer(packed, f"<u{width}"), 0
            while at < len(ids):
                piece = ids[at:at + size - held]
                waiting.append((doc_id, at, piece, len(ids)))
                at, held = at + len(piece), held + len(piece)
                if held == size:
                    rows += close(waiting, sequence)
                    sequence, waiting, held = sequence + 1, [], 0
        yield table(rows)
    rows = []
    while held:
        room, part = 1 << held.bit_length() - 1, []
        held -= room
        while room:
            doc_id, start, ids, tokens = waiting.pop(0)
            part.append((doc_id, start, ids[:room], tokens))
            if len(ids) > room:
                waiting.insert(0, (doc_id, start + room, ids[room:], tokens))
            room -= len(part[-1][2])
        rows += close(part, sequence)
        sequence += 1
    yield table(rows)


def pack(docs: DataFrame, tokenizer_json: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each piece of a document in a sequence; ``size`` is a power of two.

    ``start`` counts the document's tokens before the piece, ``offset`` those of
    the sequence.
    """
    ordered = (stored(tokenised(docs, tokenizer_json), "token-ids")
               .repartitionByRange("place", "tie").sortWithinPartitions("place", "tie", "doc_id"))
    return ordered.mapInPandas(lambda batches: _cut(batches, size), PIECES)


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The definition of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return pack(read_table(spark, sf_dir, "documents"), read_tokenizer())
