"""Token ids of whole texts, by the public ``tokenizers`` and ``sentencepiece`` libraries.

A vocabulary file is read once where the job is declared and travels with the
job, so executors need no copy of it.  Texts are cut only at boundaries no
token crosses, which bounds the memory a very long text takes.

Most vocabularies for lower-cased text drop white space and never join words.
For those a text's ids are its words' ids one after the other, and because a
few words make up most of any corpus, every worker remembers the ids of the
words it has met.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# UTF-8 bytes that are encoded at once; a text of more characters than a quarter is cut.
BATCH_BYTES = 1 << 22
# Words whose ids a worker remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 800_000

# One run of Latin letters, then one run of ASCII punctuation (no apostrophe,
# which starts contractions).
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")
_LATIN_1 = "".join(map(chr, range(0xC0, 0x100)))
# A single space before a letter; for texts written without spaces, the end of a sentence before one.
_SPACE_CUT = re.compile(r"(?<=\S) (?=[^\W\d_])")
_SAFE_CUT = re.compile(_SPACE_CUT.pattern + r"|(?<=[。！？])(?=[^\W\d_])")


def load_vocabulary(path: str) -> tuple[str, bytes]:
    """Kind (file suffix) and content of a vocabulary file (``.json`` or ``.model``)."""
    suffix = Path(path).suffix
    if suffix not in (".json", ".model"):
        raise ValueError(f"{path}: expected a .json or .model vocabulary")
    return suffix, Path(path).read_bytes()


@functools.lru_cache(maxsize=4)
def encoder(vocabulary: tuple[str, bytes]) -> JsonEncoder | PieceEncoder:
    """The encoder of a loaded vocabulary, one per worker process."""
    return (JsonEncoder if vocabulary[0] == ".json" else PieceEncoder)(vocabulary[1])


def cut(text: str, limit: int, keep_space: bool = True) -> Iterator[str]:
    """``text`` in pieces of about ``limit`` characters, cut before a single space that a letter follows, or after 。, ！ or ？.

    A text with neither stays whole.  ``keep_space=False`` is for vocabularies
    that put a space before every piece: it cuts at spaces only and leaves
    them out.
    """
    start, safe = 0, _SAFE_CUT if keep_space else _SPACE_CUT
    while len(text) - start > limit and (found := safe.search(text, start + limit)):
        yield text[start : found.start()]
        start = found.start() if keep_space else found.end()
    yield text[start:]


def balanced_batches(
    texts: Iterable[str | None], keep_space: bool, batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[list[int], list[str]]]:
    """(text numbers, pieces) with at most about ``batch_bytes`` bytes of UTF-8 in each batch; null texts count as empty."""
    owners, pieces, size = [], [], 0
    for i, text in enumerate(texts):
        for piece in cut(text or "", batch_bytes // 4, keep_space):
            width = len(piece) if piece.isascii() else len(piece.encode())
            if size and size + width > batch_bytes:
                yield owners, pieces
                owners, pieces, size = [], [], 0
            owners.append(i)
            pieces.append(piece)
            size += width
    if pieces:
        yield owners, pieces


def ids_of_texts(encode: JsonEncoder | PieceEncoder, texts: Iterable[str | None], end_id: int) -> Iterator[np.ndarray]:
    """The ids of each text followed by ``end_id``, as little-endian uint32."""
    current, parts, end = 0, [], np.array([end_id], "<u4")
    for owners, pieces in balanced_batches(texts, encode.keep_space):
        ids, counts = encode.encode_batch(pieces)
        stops = np.cumsum(counts)
        for owner, start, stop in zip(owners, (stops - counts).tolist(), stops.tolist()):
            if owner != current:
                yield np.concatenate([*parts, end])
                current, parts = owner, []
            parts.append(ids[start:stop])
    if parts:
        yield np.concatenate([*parts, end])


def _joined(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([i for own in ids for i in own], "<u4"), np.array([len(own) for own in ids], np.int64)


def pack(*ids: int) -> bytes:
    """Ids as little-endian uint32 bytes."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _is_latin_1(text: str) -> bool:
    try:
        text.encode("latin-1")
        return True
    except UnicodeEncodeError:
        return False


class _Words(dict):
    """Ids (little-endian uint32 bytes) by word, filled on demand."""

    def __init__(self, ids_of):
        super().__init__()
        self.ids_of = ids_of

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids = self.ids_of(word)
        return ids


class JsonEncoder:
    """Ids by a ``tokenizers`` file, without truncation, padding or added special tokens."""

    keep_space = True
    PROBES = ("Word", "über", "ÀÉ", "end.", "a,b", "x", "...", "Ñandú!?", "don't")

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer, pre_tokenizers

        # A task has one core; threads of the library's own would contend with the other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        # How the library spells the UTF-8 bytes of accented letters.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {ord(c): spell(c)[0][0] for c in _LATIN_1}
        self.stops = {mark: self._run(mark) for mark in ".,"}
        self.words = _Words(self._word)
        self.by_word = (
            not self._whole(" \n ")
            and self._whole("two words") == self._whole("two") + self._whole("words")
            and all(self._word(p) == self._whole(p) for p in self.PROBES)
        )

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _run(self, run: str) -> bytes:
        spelled = run if run.isascii() else run.translate(self.spelling)
        return pack(*[t.id for t in self.model.tokenize(spelled)]) if run else b""

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return self._run(word.lower())
        # A letter that stays a letter in lower case (İ does not) ends its run before a stop.
        if word[-1:] in self.stops and word[-2:-1] < "\u0530" and word[-2:-1].lower().isalpha():
            return self.words[word[:-1]] + self.stops[word[-1]]
        plain = _PLAIN_WORD.fullmatch(word)
        return self._run(plain[1].lower()) + self._run(plain[2]) if plain else self._whole(word)

    def _plain(self, text: str) -> str:
        """``text`` with spaces for line breaks, and in lower case where that cannot change an id."""
        if "<|" not in text and (text.isascii() or _is_latin_1(text)):
            text = text.lower()
        return text.replace("\n", " ")

    def lengths(self, texts: list[str]) -> list[int]:
        """How many ids each of ``texts`` has, by one call of the library."""
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_batch(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, one after the other, and how many each has."""
        if not self.by_word:
            return _joined([e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        split = pc.split_pattern(pa.array(map(self._plain, texts), pa.large_string()), " ")
        words = split.values.dictionary_encode()
        known = list(map(self.words.__getitem__, words.dictionary.to_pylist()))
        lengths = np.fromiter(map(len, known), np.int64, len(known)) // 4
        table, starts = np.frombuffer(b"".join(known), "<u4"), np.cumsum(lengths) - lengths
        codes = words.indices.to_numpy()
        counts = lengths[codes]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = table[np.repeat(starts[codes] - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, np.diff(ends[split.offsets.to_numpy()])


class PieceEncoder:
    """Ids by a ``sentencepiece`` model, without begin or end tokens."""

    keep_space = by_word = False

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=content)

    def encode_batch(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _joined(self.processor.encode(texts, num_threads=1))

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.processor.encode(texts, num_threads=1)]
