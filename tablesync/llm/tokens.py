"""Fast token ids from a public vocabulary file of the ``tokenizers`` library.

Meant for vocabularies that drop white space, whose words are encoded
independently of each other.  A text is cut at blanks and line ends, every
distinct word is encoded once per worker, and a text's ids are the joined ids
of its words.  The result equals encoding the whole text.
"""

from __future__ import annotations

import os
import string

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

VOCABULARY = "word_bpe_49k.json"
#: Words that one worker remembers; the older half is forgotten beyond it.
REMEMBERED = 1_200_000


def vocabulary(path: str | None = None) -> str:
    """The content of a vocabulary file, by default the one in ``$TOKENIZER_DIR``.

    It is read where the job starts and sent to the tasks, so that executors
    need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.full = Tokenizer.from_str(content)
        # Lower-case letters of one word need neither normalising nor splitting.
        self.plain = Tokenizer.from_str(content)
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        ids = self.full.get_vocab()
        self.last = np.zeros(max(ids.values()) + 1, bool)
        self.last[[i for word, i in ids.items() if word.endswith("</w>")]] = True
        self.new: dict[str, bytes] = {"": b""}
        self.old: dict[str, bytes] = {}

    def _encode(self, word: str) -> bytes:
        return np.array(self.full.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        new, old = self.new, self.old
        stems, rest = set(), []
        for w in words:
            if w in old:
                new[w] = old[w]
                continue
            stem = w.rstrip(string.punctuation)
            if stem.isalpha() and stem.islower() and _simple(stem):
                if stem in old:
                    new[stem] = old[stem]
                elif stem not in new:
                    stems.add(stem)
                if stem != w:
                    # The vocabulary splits closing marks from letters and encodes them on their own.
                    marks = w[len(stem):]
                    if marks not in new:
                        new[marks] = self._encode(marks)
                    rest.append((w, stem, marks))
            else:
                new[w] = self._encode(w)
        stems = list(stems)
        for k in range(0, len(stems), 5000):
            part = stems[k:k + 5000]
            ids = np.array(self.plain.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends = ((np.flatnonzero(self.last[ids]) + 1) * 4).tolist()
            data, start = ids.tobytes(), 0
            for w, end in zip(part, ends, strict=True):
                new[w] = data[start:end]
                start = end
        for w, stem, marks in rest:
            new[w] = new[stem] + new[marks]

    def __call__(self, texts: list[str]) -> list[bytes]:
        out = []
        for k in range(0, len(texts), 200):
            split = [(t.lower() if _simple(t) else t).replace("\n", " ").split(" ") for t in texts[k:k + 200]]
            missing = set().union(*split).difference(self.new)
            if len(self.new) + len(missing) > REMEMBERED // 2:
                self.old, self.new = self.new, {"": b""}
                missing = set().union(*split).difference(self.new)
            self._learn(missing)
            get = self.new.__getitem__
            out += [b"".join(map(get, words)) for words in split]
        return out


def _simple(text: str) -> bool:
    """Whether no character is beyond Latin-1: lower-casing then commutes with
    the normalising that the vocabulary asks for."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


_encoders: dict[int, WordEncoder] = {}


def encoder(content: str) -> WordEncoder:
    """This worker's encoder, kept between tasks so that known words stay known."""
    key = hash(content)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(content)
    return _encoders[key]
