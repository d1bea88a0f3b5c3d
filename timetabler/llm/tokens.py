"""Token ids of many texts with a tokenizer that drops white space and case.

Such a tokenizer treats every word by itself, so a word that was seen before
need not be cut up again.  Most words of a corpus are repeats, which makes this
several times faster than giving it whole texts."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import cache
from pathlib import Path

import numpy as np

#: Distinct words that a Python worker remembers from one task to the next, at
#: about 200 bytes each.
MOST_WORDS = 500_000
#: Id that ends a document.
END_ID = 1


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case; special tokens like ``<|x|>`` depend on case."""
    data = (text or "").encode()
    return (data if b"<|" in data else data.lower()).split()


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def word_encoder(tokenizer_json: str, most_words: int = MOST_WORDS) -> Callable[[list[str | None]], list[bytes]]:
    """Function from texts to their ids, each as an unsigned 16-bit number,
    followed by ``END_ID``.  A null text is empty."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    if tokenizer.get_vocab_size() > 1 << 16:
        raise ValueError("ids of this tokenizer need more than 16 bits")
    ends_word = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    ends_word[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
    known, end = {}, array("H", [END_ID]).tobytes()

    def one_by_one(words: list[bytes]) -> None:
        for word, found in zip(words, tokenizer.encode_batch([w.decode() for w in words], add_special_tokens=False)):
            known[word] = array("H", found.ids).tobytes()

    def together(words: list[bytes]) -> None:
        """Words of letters only, each of which ends with an end-of-word token."""
        ids = np.array(tokenizer.encode(b" ".join(words).decode(), add_special_tokens=False).ids, dtype="<u2")
        cuts = (2 * np.flatnonzero(ends_word[ids]) + 2).tolist()
        if len(cuts) != len(words):
            return one_by_one(words)
        data = ids.tobytes()
        known.update(zip(words, [data[a:b] for a, b in zip([0, *cuts], cuts)]))

    def learn(words: set[bytes]) -> None:
        letters = [w for w in words if w.isalpha() or w.decode().isalpha()]
        for i in range(0, len(letters), 1024):
            together(letters[i:i + 1024])
        one_by_one(list(words.difference(letters)))

    def encode(texts: list[str | None]) -> list[bytes]:
        words = [words_of(text) for text in texts]
        new = set().union(*words).difference(known)
        stopped = {w for w in new if w[-1] in b".," and w[-2:-1].isalpha()}  # a stop after a letter is a word of its own
        added = (new - stopped | {w[:-1] for w in stopped} | {b".", b","}).difference(known)
        learn(added)
        known.update([(w, known[w[:-1]] + known[w[-1:]]) for w in stopped])
        ids = [b"".join(map(known.__getitem__, own)) + end for own in words]
        if len(known) > most_words:  # the words that came first are the common ones
            for word in added | stopped:
                del known[word]
        return ids

    return encode


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's definition, to be sent along with a task."""
    return Path(path or tokenizer_file()).read_text(encoding="utf-8")
