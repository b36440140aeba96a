"""Tokenizers that remember the words they have encoded.

Most of a corpus is made of words seen before. Where a tokenizer provably never joins
characters across the start of a word, a text's ids are its words' ids in sequence, so each
word is encoded by the tokenizer's own library once and looked up afterwards: once for a few
hundred texts that are encoded together (``DistinctWords``), or once per worker (``WordMemory``).
Any other tokenizer gets whole texts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
import types
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np

#: Words remembered by one worker, 200 to 400 bytes each. The first ones met include the frequent ones.
MOST_WORDS = 400_000

#: A space that follows something other than white space starts a word. U+2581 stands for a space inside pieces.
WORD_START = re.compile("(?<=[^\\s▁]) ")
UNEVEN_SPACE = re.compile("\\s |▁")
INNER_SPACE = re.compile("[ ▁]")


def split_words(text: str) -> list[str]:
    """The text cut at every space that starts a word; joining the parts with spaces gives it back."""
    if text.startswith(" ") or UNEVEN_SPACE.search(text):
        return WORD_START.split(text)
    return text.split(" ")


def cut_at_starts(ids: list[int], starts: np.ndarray) -> list[list[int]]:
    """Ids of several words in sequence, cut where an id that ``starts`` a word comes."""
    at = np.flatnonzero(starts[np.array(ids, np.int64)]).tolist()
    return [ids[a:b] for a, b in zip(at, [*at[1:], len(ids)], strict=True)]


#: Characters of the texts whose distinct words are encoded together; a longer text is taken by itself.
BATCH_CHARS = 1 << 22

#: Distinct words that the library gets as one text.
JOINED_WORDS = 1000


def text_batches(texts: list[str | None], most: int = BATCH_CHARS) -> Iterator[slice]:
    """The texts in slices of about ``most`` characters."""
    number = np.cumsum([len(text or "") for text in texts]) // most
    cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(texts)]
    return (slice(a, b) for a, b in zip(cuts, cuts[1:]))


class PieceCodec:
    """A sentencepiece model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = self.spec.normalizer_spec
        joined = any("▁" in piece.piece.lstrip("▁") for piece in self.spec.pieces)
        self.by_word = (self.spec.trainer_spec.model_type == 2 and not joined and rules.add_dummy_prefix
                        and rules.escape_whitespaces and not rules.remove_extra_whitespaces
                        and not rules.precompiled_charsmap and not self.spec.trainer_spec.treat_whitespace_as_suffix)
        self.space = "" if rules.add_dummy_prefix else " "  # most models put it there by themselves
        self.lone_space = [self.library.piece_to_id("▁")]
        self.starts = np.array([piece.piece.startswith("▁") for piece in self.spec.pieces])

    def encode_starts(self, texts: list[str]) -> list[list[int]]:
        """Ids of whole texts, or of first words."""
        return [self.library.encode(text) for text in texts]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of words that follow a space and hold none; the library puts a space before a text by itself."""
        return cut_at_starts(self.library.encode(" ".join(words)), self.starts) if words else []

    def encode_joined(self, texts: list[str]) -> list[list[int]]:
        """Ids of texts made of such words, each behind a space."""
        return self.library.encode(texts, num_threads=1)

    def encode_odd_word(self, word: str) -> list[int]:
        """Ids of a word that is empty or holds further spaces."""
        return self.library.encode(self.space + word) if word else self.lone_space

    def lone_words(self) -> list[str]:
        """Vocabulary strings that can stand as a word after a space."""
        return [piece.piece[1:] for piece in self.spec.pieces if piece.type == 1 and piece.piece.startswith("▁")
                and len(piece.piece) > 1 and piece.piece[1] != "▁"]


class JsonCodec:
    """A tokenizer of the tokenizers library, given as the text of its JSON file."""

    def __init__(self, description: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(description.decode())
        self.library.no_truncation()
        self.library.no_padding()
        spec = json.loads(description)
        special = {t["id"] for t in spec["added_tokens"]}
        self.starts = np.zeros(self.library.get_vocab_size(), bool)
        self.starts[[i for token, i in self.library.get_vocab().items() if token.startswith("Ġ") and i not in special]] = True
        pre = spec.get("pre_tokenizer") or {}
        self.byte_level = pre.get("type") == "ByteLevel" and not spec.get("normalizer")
        # The byte-level pattern begins a new part at each space after a character that isn't white space.
        self.by_word = (spec["model"]["type"] == "BPE" and pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
                        and not pre.get("add_prefix_space") and not spec.get("normalizer")
                        and not any(set(" \t\r\n") & set(t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"]
                                    for t in spec["added_tokens"]))

    def encode_starts(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return cut_at_starts(self.encode_starts([" " + " ".join(words)])[0], self.starts) if words else []

    def encode_joined(self, texts: list[str]) -> list[list[int]]:
        return self.encode_starts([" " + text for text in texts])

    def encode_odd_word(self, word: str) -> list[int]:
        return self.encode_starts([f" {word}"])[0]

    def lone_words(self) -> list[str]:
        """Vocabulary strings that can stand as a word after a space (ASCII ones; their bytes are written as they are)."""
        return [token[1:] for token in self.library.get_vocab() if token.startswith("Ġ") and token[1:].isascii()
                and len(token) > 1]


def open_codec(name: str, content: bytes) -> PieceCodec | JsonCodec:
    """The codec for a tokenizer file: ``.model`` for sentencepiece, ``.json`` for tokenizers."""
    if name.endswith(".model"):
        return PieceCodec(content)
    if name.endswith(".json"):
        return JsonCodec(content)
    raise ValueError(f"not a known tokenizer file: {name}")


def spread(numbers: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where the values of each of ``numbers`` lie, if those of number i begin at ``first[i]`` and are ``lengths[i]`` many."""
    sizes = lengths[numbers]
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[numbers] - ends + sizes, sizes)


def number_words(texts: list[str | None], by_word: bool, spaced: bool) -> tuple[dict[str, int], dict[str, int], list[int], list[int]]:
    """The words of ``texts`` as numbers, and where each text's begin.

    The first result numbers the different words that follow a space, from 0; the second those that begin a text,
    as -1, -2 and so on. With ``spaced``, a space stands before each text. Without ``by_word``, a text is one word.
    """
    behind: dict[str, int] = defaultdict(count().__next__)
    begins: dict[str, int] = defaultdict(count(-1, -1).__next__)
    numbers, borders = [], [0]
    for text in texts:
        if text:
            words = split_words(text) if by_word else [text]
            if not spaced:
                numbers.append(begins[words[0]])
                del words[0]
            numbers += map(behind.__getitem__, words)
        borders.append(len(numbers))
    return behind, begins, numbers, borders


class DistinctWords:
    """The words of a few texts, each different one encoded once.

    ``words`` holds the different ones, ``ids`` their ids in sequence, ``first`` and ``lengths`` where each word's ids
    begin and how many they are. ``numbers`` names the words of all texts in sequence, those of text i from
    ``borders[i]`` on. ``numbered`` is what ``number_words`` gives for the texts.
    """

    def __init__(self, codec: PieceCodec | JsonCodec, numbered: tuple[dict[str, int], dict[str, int], list[int], list[int]]):
        behind, begins, numbers, borders = numbered
        self.words = [*behind, *begins]
        self.numbers, self.borders = np.array(numbers, np.int64), np.array(borders)
        self.numbers[self.numbers < 0] = len(behind) - 1 - self.numbers[self.numbers < 0]
        even = [i for i, word in enumerate(behind) if codec.by_word and word and " " not in word and "▁" not in word]
        joined = [" ".join(map(self.words.__getitem__, even[i:i + JOINED_WORDS])) for i in range(0, len(even), JOINED_WORDS)]
        ids = codec.encode_joined(joined) if joined else []
        flat = np.fromiter(chain.from_iterable(ids), np.int32, sum(map(len, ids)))
        self.first, self.lengths = np.zeros(len(self.words), np.int64), np.zeros(len(self.words), np.int64)
        starts = np.flatnonzero(codec.starts[flat])
        self.first[even], self.lengths[even] = starts, np.diff(starts, append=len(flat))
        odd = sorted(set(range(len(behind))).difference(even))
        others = [codec.encode_odd_word(self.words[i]) for i in odd] + (codec.encode_starts([*begins]) if begins else [])
        at, sizes = [*odd, *range(len(behind), len(self.words))], np.array([len(own) for own in others], np.int64)
        self.first[at], self.lengths[at] = len(flat) + np.cumsum(sizes) - sizes, sizes
        self.ids = np.concatenate([flat, np.fromiter(chain.from_iterable(others), np.int32, sizes.sum())])

    def all_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in sequence, and where each text's begin."""
        return self.ids[spread(self.numbers, self.first, self.lengths)], self.sums(self.lengths)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of a word's value over all words before each text, and over all."""
        return np.concatenate([[0], np.cumsum(values[self.numbers])])[self.borders]


class WordMemory:
    """Values of words, made from their ids by ``keep(words, ids)`` and remembered for later texts."""

    def __init__(self, codec: PieceCodec | JsonCodec, keep, most: int = MOST_WORDS, known: dict | None = None):
        self.codec, self.keep, self.most, self.words = codec, keep, most, dict(known or {})

    def make(self, words: list[str]) -> dict:
        """Values of words that aren't remembered, merged in one call."""
        even = [word for word in words if word and not INNER_SPACE.search(word)]
        made = dict(zip(even, self.keep(even, self.codec.encode_words(even)), strict=True))
        if len(even) < len(words):
            odd = [word for word in words if word not in made]
            made.update(zip(odd, self.keep(odd, [self.codec.encode_odd_word(word) for word in odd]), strict=True))
        return made

    def values(self, text: str) -> list:
        """The kept values of the text's parts, in order; none for an empty text."""
        if not text:
            return []
        if not self.codec.by_word:
            return list(self.keep([text], self.codec.encode_starts([text])))
        first, *rest = split_words(text)
        words = self.words
        start, = self.keep([first], self.codec.encode_starts([first]))
        new = list(set(rest).difference(words))
        if not new:
            return [start, *map(words.__getitem__, rest)]
        made = self.make(new)
        if len(words) + len(new) <= self.most:
            words.update(made)
            return [start, *map(words.__getitem__, rest)]
        return [start, *[made[word] if word in made else words[word] for word in rest]]


def once_per_worker(key: tuple, make):
    """``make()``, kept for later tasks of the same Python worker.

    Tasks carry this package's code with them, so its own globals last for one task only.
    """
    held = sys.modules.setdefault(f"{__name__}_held", types.ModuleType("held")).__dict__
    if key not in held:
        held[key] = make()
    return held[key]


def read_tokenizer(path: str) -> tuple[str, str, bytes]:
    """Name, digest and content of a tokenizer file, read where the job is started and sent to the tasks."""
    with open(path, "rb") as file:
        content = file.read()
    return os.path.basename(path), hashlib.sha256(content).hexdigest(), content


def tokenizer_path(name: str) -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR gives."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
