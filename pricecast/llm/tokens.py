"""Token ids of whole texts with a public tokenizer file."""
from __future__ import annotations

import functools
import itertools
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
from tokenizers import Tokenizer

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already

KNOWN_WORDS = 1_000_000
LONG_WORD = 64
GROUP_CHARS = 500_000
_NEIGHBOURS = re.compile(r"\s\s")
_WORD_START = re.compile(r"(?<=\S)(?=[ \n]\S)")


def default_tokenizer() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _words(text: str) -> list[str]:
    """Split before every space or newline that stands alone between other characters.

    A piece after the first stands for itself if it begins with a newline, else
    for itself behind a space.
    """
    if _NEIGHBOURS.search(text) is None:
        return text.replace("\n", " \n").split(" ")
    first, *rest = _WORD_START.split(text)
    return [first, *(w[1:] if w[0] == " " else w for w in rest)]


def _with_space(word: str) -> str:
    return word if word[:1] == "\n" else " " + word


class TextEncoder:
    """Encodes texts, special tokens not added, and remembers the ids of words.

    A byte-level tokenizer never joins a word with what precedes its leading
    space, so a text's ids are those of its words in a row and frequent words
    need encoding only once. Other kinds of tokenizers get whole texts. At most
    ``KNOWN_WORDS`` words of up to ``LONG_WORD`` characters are remembered; others are
    encoded each time.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        kind = json.loads(self.tokenizer.to_str())
        step = kind["pre_tokenizer"] or {}
        self.by_word = (kind["normalizer"] is None and step.get("type") == "ByteLevel"
                        and step.get("use_regex", True) and not step.get("add_prefix_space"))
        self.known: dict[str, bytes] = {}
        added = self.tokenizer.get_added_tokens_decoder()
        names = [self.tokenizer.id_to_token(k) or "" for k in range(self.tokenizer.get_vocab_size())]
        #: UTF-8 bytes that each id stands for; byte-level tokens are written with one character a byte.
        self.lengths = np.array([len(t.encode()) if k in added else len(t) for k, t in enumerate(names)])

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words that follow each other in one text, which takes half the time of single texts."""
        [found] = self.tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)
        ids = np.array(found.ids, dtype="<u4")
        ends = np.cumsum(self.lengths[ids])
        cuts = 4 * np.searchsorted(ends, np.cumsum([0, *map(len, map(str.encode, words))]), side="right")
        data = ids.tobytes()
        return [data[a:b] for a, b in itertools.pairwise(cuts.tolist())]

    def _group(self, texts: list[str]) -> Iterator[np.ndarray]:
        if not self.by_word:
            yield from (np.frombuffer(b, dtype="<u4") for b in self._encode(texts))
            return
        split = [_words(t) for t in texts]
        firsts = self._encode([words.pop(0) for words in split])
        new = set().union(*split).difference(self.known)
        # A lone space has no place of its own in a joined text, so words that may end in one are encoded singly.
        joined, alone = [], []
        for word in new:
            (alone if word == "" or word[-1].isspace() else joined).append(word)
        passing = new if len(self.known) >= KNOWN_WORDS else [w for w in new if len(w) > LONG_WORD]
        self.known.update(zip(alone, self._encode([_with_space(w) for w in alone])))
        if joined:
            self.known.update(zip(joined, self._encode_words([_with_space(w) for w in joined])))
        for first, words in zip(firsts, split):
            yield np.frombuffer(first + b"".join(map(self.known.__getitem__, words)), dtype="<u4")
        for word in passing:
            del self.known[word]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers; a null text has none."""
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= GROUP_CHARS:
                yield from self._group(group)
                group, size = [], 0
        if group:
            yield from self._group(group)


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker; workers live on between tasks and keep their words."""
    return TextEncoder(path)
