"""Byte-level BPE ids of whole texts, encoded word by word inside Spark tasks.

A byte-level BPE tokenizer never joins characters across a single space that
stands between two other characters, so a text can be cut there and each word
encoded once for many texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "byte_bpe_50k.json"

WIDE_SPACE = r"[\s\v\x{85}\p{Z}] | [\s\v\x{85}\p{Z}]"
WORD_CUT = re.compile(r"(?<!\s) (?!\s)")
CACHED_WORDS = 200_000
WORDS_PER_CALL = 64
TEXT_PER_ROUND = 2_000_000


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class TextEncoder:
    """Turns texts into ids (little-endian unsigned 32-bit), remembering words."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._spaced = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that start with a space
        self._spaced[[i for token, i in vocabulary.items() if token[0] == "Ġ"]] = True
        self._words: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word with a space before it.

        Calls are dear, so words that neither hold a space nor have white space at
        an end are encoded many at a time, and parted at the ids that start with a space.
        """
        plain, other = [], []
        for word in words:
            (plain if word and word.strip() == word and " " not in word else other).append(word)
        runs = [plain[i:i + WORDS_PER_CALL] for i in range(0, len(plain), WORDS_PER_CALL)]
        found = dict(zip(other, self._encode([" " + word for word in other])))
        for run, ids in zip(runs, self._encode([" " + " ".join(run) for run in runs])):
            edge = (4 * np.flatnonzero(self._spaced[np.frombuffer(ids, "<u4")])).tolist()
            found.update(zip(run, [ids[a:b] for a, b in zip(edge, [*edge[1:], len(ids)])], strict=True))
        return found

    def _ids_of_words(self, words: list[str]) -> list[bytes]:
        """Ids of each distinct word with the space before it."""
        if len(self._words) > CACHED_WORDS:  # words in use move over from the older half
            self._words, self._older = {}, self._words
        new = [word for word in words if word not in self._words]
        known = {word: self._older[word] for word in new if word in self._older}
        self._words.update(known)
        self._words.update(self._encode_words([word for word in new if word not in known]))
        return list(map(self._words.__getitem__, words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; equal to encoding each text in one call."""
        column = pa.array(texts, pa.large_string())
        wide = np.asarray(pc.match_substring_regex(column, WIDE_SPACE))
        order = np.argsort(wide, kind="stable")
        cut = pa.concat_arrays([
            pc.split_pattern(column.filter(pa.array(~wide)), " "),
            pa.array([WORD_CUT.split(texts[i]) for i in np.flatnonzero(wide)], pa.list_(pa.large_string()))])
        first = np.asarray(cut.offsets)
        flat = cut.values.dictionary_encode()
        word = np.array(flat.indices, np.int64)
        heads = pc.take(cut.values, pa.array(first[:-1])).to_pylist()  # no space before these
        ids = self._ids_of_words(flat.dictionary.to_numpy(zero_copy_only=False).tolist())
        word[first[:-1]] = len(ids) + np.arange(len(heads))
        ids += self._encode(heads)

        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        source = np.frombuffer(b"".join(ids), "<u4")
        count = size[word]
        end = np.cumsum(count)
        shift = (np.cumsum(size) - size)[word] - (end - count)
        joined = source[np.repeat(shift, count) + np.arange(end[-1])]
        edge = np.append(0, end)[first].tolist()
        return [joined[edge[i]:edge[i + 1]].tobytes() for i in np.argsort(order).tolist()]


@lru_cache(maxsize=1)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def encode_texts(texts: Iterable[str | None], path: str, end_id: int) -> Iterator[bytes]:
    """Ids of each text followed by ``end_id``, in order; a null text counts as empty."""
    encoder, end = _encoder(path), np.array([end_id], "<u4").tobytes()
    waiting: list[str] = []
    size = 0
    for text in texts:
        waiting.append(text or "")
        size += len(waiting[-1])
        if size >= TEXT_PER_ROUND:
            yield from (ids + end for ids in encoder.encode(waiting))
            waiting, size = [], 0
    if waiting:
        yield from (ids + end for ids in encoder.encode(waiting))
