"""Packing tokenised documents into fixed-length training sequences.

Each task tokenises its own documents and packs them in groups of bounded
size, so no token leaves its task: there is no shuffle, and a group leaves less
than one sequence of padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import table

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")
WORD_END = "</w>"
# Python's split() also breaks at these, which tokenisers take as characters.
SEPARATORS = "\x1c\x1d\x1e\x1f"


class WordTokenizer:
    """Token ids of texts for a lower-case vocabulary that never joins words across white space.

    Ids are kept per word in a cache of about ``cache_words`` entries at most, so a
    frequent word is tokenised once per worker process. New words are tokenised together,
    as one text, and told apart by their places in it.
    """

    def __init__(self, path: str, cache_words: int = 1_000_000):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._cache: dict[str, bytes] = {}
        self._cache_words = cache_words
        self._ends_word = np.zeros(max(self._tokenizer.get_vocab().values(), default=0) + 1, bool)
        self._ends_word[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True

    @classmethod
    def of_worker(cls, path: str) -> WordTokenizer:
        """The tokeniser of this worker process, with the words that its earlier tasks have met."""
        if "_own" not in vars(cls) or cls._own[0] != path:
            cls._own = (path, cls(path))
        return cls._own[1]

    def _encode_letters(self, words: list[str]) -> list[bytes] | None:
        """Ids of words that consist of letters, told apart by the tokens that end a word.

        That spares the tokeniser from tracking places in the text."""
        found = np.asarray(self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        bounds = [0, *(4 * (np.flatnonzero(self._ends_word[found]) + 1)).tolist()]
        if len(bounds) != len(words) + 1:
            return None
        ids = found.tobytes()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        found = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.asarray(found.ids, "<u4").tobytes()
        places = np.fromiter((start for start, _ in found.offsets), np.int64, len(found.ids))
        starts = np.cumsum([0] + [len(w) + 1 for w in words])
        bounds = (4 * np.searchsorted(places, starts)).tolist()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]

    def _encode_text(self, text: str) -> bytes:
        return np.asarray(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _add(self, new: set[str]) -> None:
        """Tokenise words that are not in the cache.

        A full stop or comma after a letter is a token of its own, so such a word
        takes the ids of the word without it.
        """
        cache = self._cache
        ended = {w for w in new if w[-1] in ".," and w[-2:-1].lower().isalpha()}
        plain = [w for w in (new - ended) | {w[:-1] for w in ended} | {".", ","} if w not in cache]
        letters = [w for w in plain if w.isalpha()]
        mixed = [w for w in plain if not w.isalpha()]
        if letters:
            cache.update(zip(letters, self._encode_letters(letters) or self._encode_words(letters)))
        if mixed:
            cache.update(zip(mixed, self._encode_words(mixed)))
        for w in ended:
            cache[w] = cache[w[:-1]] + cache[w[-1]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        split = [self._words(t) for t in texts]
        if len(self._cache) > self._cache_words:
            self._cache.clear()
        cache = self._cache
        new = set().union(*filter(None, split)).difference(cache)
        if new:
            self._add(new)
        return [b"".join(map(cache.__getitem__, words)) if words is not None else self._encode_text(text)
                for words, text in zip(split, texts)]

    @staticmethod
    def _words(text: str) -> list[str] | None:
        """The text's words, lower-cased as the vocabulary has them; None if it must be read whole."""
        if any(c in text for c in SEPARATORS):
            return None
        # Marks of special tokens must keep their case, and a final sigma has a lower case of its own.
        return (text if "<|" in text or "\u03a3" in text else text.lower()).split()


def plan_sequences(lengths: np.ndarray, capacity: int, linear: float, quadratic: float
                   ) -> tuple[int, list[tuple[int, int, int, int, int]]]:
    """Pieces (document, start, length, sequence, offset) and the number of sequences.

    A document's whole multiples of ``capacity`` fill sequences of their own.
    The rests, longest first, each go to the sequence of lowest attention cost
    (linear * n + quadratic * n^2 summed over its pieces) that has room; a rest
    that fits nowhere is cut over the sequences of lowest cost.
    """
    pieces = []
    sequence = 0
    for doc in np.flatnonzero(lengths >= capacity):
        for start in range(0, int(lengths[doc]) - capacity + 1, capacity):
            pieces.append((int(doc), start, capacity, sequence, 0))
            sequence += 1
    rests = lengths % capacity
    room = np.full(-(-int(rests.sum()) // capacity), capacity)
    cost = np.zeros(len(room))
    order = np.argsort(-rests, kind="stable")
    for doc in order[: np.count_nonzero(rests)]:
        left, end = int(rests[doc]), int(lengths[doc])
        while left:
            fits = room >= left
            at = int(np.argmin(np.where(fits if fits.any() else room > 0, cost, np.inf)))
            n = min(left, int(room[at]))
            pieces.append((int(doc), end - left, n, sequence + at, capacity - int(room[at])))
            room[at] -= n
            cost[at] += linear * n + quadratic * n * n
            left -= n
    return sequence + len(room), pieces


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1,
                   linear: float = 1.0, quadratic: float = 1.0 / 4096,
                   group_tokens: int = 2_000_000) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``docs`` needs doc_id and text; its other columns are ignored. Every
    document is its tokens followed by ``end_id``, a NULL or empty text being
    that id alone. Returns one row per piece: doc_id, start and length within
    the document's tokens, doc_tokens, sequence_id, offset within the sequence,
    and the piece's ids as little-endian unsigned 32-bit integers. Rows with
    equal ids are packed separately. ``tokenizer_file`` must be readable on
    every worker. Memory is bounded by ``group_tokens`` or the longest document.
    """
    end = np.asarray([end_id], "<u4").tobytes()
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                        ("offset", pa.int64()), ("ids", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.of_worker(tokenizer_file)
        first = TaskContext.get().partitionId() << 40
        names: list[int | None] = []
        ids: list[bytes] = []
        held = 0

        def packed() -> pa.RecordBatch:
            nonlocal first
            lengths = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            count, pieces = plan_sequences(lengths, capacity, linear, quadratic)
            doc, start, length, sequence, offset = zip(*pieces)
            rows = pa.record_batch([
                pa.array([names[d] for d in doc], pa.int64()), pa.array(start, pa.int64()),
                pa.array(length, pa.int64()), pa.array(lengths[list(doc)], pa.int64()),
                pa.array(np.array(sequence) + first, pa.int64()), pa.array(offset, pa.int64()),
                pa.array([ids[d][4 * s:4 * (s + n)] for d, s, n in zip(doc, start, length)], pa.binary()),
            ], schema=schema)
            first += count
            names.clear()
            ids.clear()
            return rows

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                names.extend(part.column(0).to_pylist())
                new = [x + end for x in tokenizer.encode([t or "" for t in part.column(1).to_pylist()])]
                ids.extend(new)
                held += sum(map(len, new)) // 4
                if held >= group_tokens:
                    yield packed()
                    held = 0
        if ids:
            yield packed()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def default_tokenizer_file() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, with a checksum of each piece."""
    return (pack_documents(table(spark, data_dir, "documents"), default_tokenizer_file())
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                    "sequence_id", "offset"))
