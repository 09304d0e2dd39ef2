"""Byte-pair encoding and decoding of whole texts with a published vocabulary, cut at forced boundaries.

No merge can join two bytes that stand side by side in no vocabulary token, so every such byte pair is a certain
cut: the fragments between the cuts are encoded on their own and their ids concatenated.  White space is such a cut
too, because the vocabulary's splitting rule drops it.  Words repeat a lot, so each task keeps the ids of those that it
has met.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from operator import add
from weakref import proxy

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from flightcast.llm.storage import give_back_memory
from flightcast.llm.words import SLICE_BYTES, batch_slices

# Words that a task keeps before it starts afresh; a bound on memory that never changes a result.
KEPT_WORDS = 200_000

_PLAIN = re.compile(r"[\x09-\x0d\x20-\x7e]*")
# Latin, Cyrillic, common punctuation, kana, Han and Hangul: every Unicode version classes these characters alike.
SETTLED = re.compile("[\\x09-\\x0d\\x20-\\x7e\xa1-\u024f\u0400-\u045f\u2010-\u2027\u3001-\u3003\u3041-\u3094\u30a1-\u30fa"
                      "\u4e00-\u9fa5\uac00-\ud7a3\uff01-\uff0f]*")


class KnownWords(dict[str, bytes]):
    """Words with their ids; words not met before are encoded on access."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        found = self[word] = self._encode(word)
        return found


class BoundaryEncoder:
    """Encodes texts as the tokenizer in the JSON definition does, without adding special tokens."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self._names = np.full(max(vocabulary.values()) + 1, None, object)
        self._names[list(vocabulary.values())] = list(vocabulary)
        self._model = self.tokenizer.model
        # The words must not keep their encoder alive: its memory is wanted as soon as a task ends.
        self.known_words = KnownWords(partial(BoundaryEncoder._word, proxy(self)))
        model = spec["model"]
        normalizing = [step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])]
        splitting = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        unsupported = [k for k in ("dropout", "unk_token", "continuing_subword_prefix") if model.get(k)]
        if model["type"] != "BPE" or unsupported or spec.get("decoder") or spec.get("post_processor"):
            raise ValueError("only plain BPE vocabularies with word ends and no decoder are supported")
        if normalizing != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in splitting] != ["Split", "ByteLevel"] \
                or splitting[0]["behavior"] != "Removed" or not splitting[0]["invert"]:
            raise ValueError("only vocabularies of lower-case words without white space are supported")
        pattern = splitting[0]["pattern"]["Regex"]
        self._split, self._split_any = regex.compile(pattern), pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        # Character pairs (one character stands for one byte) that occur inside some vocabulary token.
        tokens = (name.removesuffix(model.get("end_of_word_suffix") or "") for name in model["vocab"])
        self.joined_pairs = frozenset(token[i:i + 2] for token in tokens for i in range(len(token) - 1))
        # The same merges for fragments that do not end a word, which take no word-end suffix.
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.inner_model = models.BPE(vocab=model["vocab"], merges=merges)

    def fragments(self, word: str) -> list[str]:
        """``word`` cut between all characters that no token holds side by side."""
        if self.joined_pairs.issuperset(map(add, word, word[1:])):
            return [word]
        cuts = [i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.joined_pairs]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _word(self, word: str) -> bytes:
        if not (word.isascii() and word.isprintable()):
            [(word, _)] = self.tokenizer.pre_tokenizer.pre_tokenize_str(word)  # one character for each byte
        *inner, last = self.fragments(word)
        ids = [token.id for token in self._model.tokenize(last)]
        if inner:
            ids = [token.id for fragment in inner for token in self.inner_model.tokenize(fragment)] + ids
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def _words(self, text: str) -> list[str]:
        """The normalized words of ``text``; printable ASCII is merely lower-cased."""
        if _PLAIN.fullmatch(text):
            return self._split.findall(text.lower())
        normal = self.tokenizer.normalizer.normalize_str(text)
        if SETTLED.fullmatch(text):
            return self._split.findall(normal)
        return [word for word, _ in self._split_any.pre_tokenize_str(normal)]

    @cached_property
    def _special_pattern(self) -> re.Pattern | None:
        names = sorted(self.specials, key=len, reverse=True)
        return re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None

    def encode(self, text: str) -> tuple[bytes, str]:
        """The ids of ``text`` as little-endian unsigned 32-bit integers, and the text that they decode to."""
        parts = self._special_pattern.split(text) if any(s in text for s in self.specials) else [text]
        encoded: list[bytes] = []
        for i, part in enumerate(parts):
            if i % 2:
                encoded.append(self.specials[part].to_bytes(4, "little"))
            else:
                encoded += map(self.known_words.__getitem__, self._words(part))
        ids = b"".join(encoded)
        return ids, " ".join(self._names[np.frombuffer(ids, "<u4")].tolist())


def _encoded(batches: Iterator[pa.Array], encoder: BoundaryEncoder) -> Iterator[pa.Array]:
    for texts in batches:
        # Ids take more room than their text, so results go back in small parts.
        for part in batch_slices(pa.record_batch([texts], names=["text"]), "text", SLICE_BYTES):
            rows = [encoder.encode(t.as_py() or "") for t in part["text"]]
            yield pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.binary()),
                                              pa.array([r[1] for r in rows], pa.string())], ["ids", "decoded"])


def with_tokens(docs: DataFrame, definition: str, text: str = "text", into: str = "tokens") -> DataFrame:
    """``docs`` with a struct of ``ids`` (binary, little-endian unsigned 32-bit) and the ``decoded`` text.

    ``definition`` is the JSON text of a tokenizer file.  A null or empty text has no ids and decodes to an empty
    text.  A column named ``into`` is replaced; all others and all rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file, a few MB

    @F.arrow_udf("struct<ids:binary,decoded:string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BoundaryEncoder(shared.value)
        give_back_memory()
        yield from _encoded(batches, encoder)
        del encoder
        give_back_memory()  # the encoder is gone, while the worker lives on

    return docs.withColumn(into, encode(F.col(text)))
