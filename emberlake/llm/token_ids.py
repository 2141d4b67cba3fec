"""Token ids of whole texts, as little-endian unsigned 32-bit integers.

The tokenizer is a ``tokenizers`` file with byte-level pre-tokenization, which
never merges across a single blank between two words, nor between the units that it
cuts words into: runs of letters, of digits and of other signs, and short endings
after an apostrophe.  The tokenizer therefore sees each unit once per task, and its ids
are looked up afterwards.  Words of Latin letters and common signs are cut here; others
go through the tokenizer as words.  Texts with any other use of blanks go through it
whole, so the ids are always its own.
"""

from __future__ import annotations

import os
import re
import struct

import pyarrow as pa
import pyarrow.compute as pc

from emberlake.llm.words import kept_by_worker

TOKENIZER_FILE = "byte_bpe_50k.json"
LONGEST_OPENING = 50  # characters

_LETTERS, _DIGITS, _BLANKS = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", "\t-\r "
# Characters whose class is beyond doubt, the unit that follows a blank, and later ones.
PLAIN = re.compile("[\0-\x7f¡-¬®-ÿ‐-‧]+")
FIRST_UNIT = re.compile(f"[{_LETTERS}]+|[{_DIGITS}]+|[^{_BLANKS}{_LETTERS}{_DIGITS}]+")
UNITS = re.compile(f"'(?:s|t|re|ve|m|ll|d)|{FIRST_UNIT.pattern}|[{_BLANKS}]+(?![^{_BLANKS}])|[{_BLANKS}]+")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    def __init__(self, path: str, most_cached: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        cuts = self.tokenizer.pre_tokenizer
        self.cuts_units = (
            isinstance(cuts, pre_tokenizers.ByteLevel) and cuts.use_regex and not cuts.add_prefix_space
            and self.tokenizer.normalizer is None
        )
        # A unit that is cut already needs only the merges; they work on characters that stand for bytes.
        self.merge = self.tokenizer.model.tokenize
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.bytes_of = {ord(c): spell(c)[0][0] for c in map(chr, range(0x2028)) if PLAIN.fullmatch(c)}
        self.most_cached = most_cached
        self.known: dict[str, bytes] = {}  # ids of words that follow a blank
        self.joined: dict[str, bytes] = {}  # ids of units that don't, and of words that texts start with

    def _whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _unit(self, unit: str) -> bytes:
        return _packed([t.id for t in self.merge(unit.translate(self.bytes_of))])

    def _opening(self, word: str) -> bytes:
        ids = self.joined.get(word)
        if ids is None:
            ids = self._whole(word)
            if len(word) <= LONGEST_OPENING:
                self.joined[word] = ids
        return ids

    def _after_blank(self, word: str) -> bytes | None:
        """Ids of a word that follows a blank; None if they may depend on what
        stands before it."""
        if not word or word[0].isspace():
            return None
        if not self.cuts_units or not (word.isascii() or PLAIN.fullmatch(word)):
            ids = self._whole(" " + word)
        else:
            first = FIRST_UNIT.match(word)[0]
            ids = self.known.get(first)
            if ids is None:
                ids = self.known[first] = self._unit(" " + first)
            if len(first) == len(word):
                return ids
            for unit in UNITS.findall(word, len(first)):
                if unit not in self.joined:
                    self.joined[unit] = self._unit(unit)
                ids += self.joined[unit]
        self.known[word] = ids
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) + len(self.joined) > self.most_cached:
            self.known.clear()
            self.joined.clear()
        texts = [t or "" for t in texts]
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = [self.known.get(w) or self._after_blank(w) for w in distinct]
        unsure = None in ids
        which, at = words.indices.to_numpy().tolist(), split.offsets.to_numpy().tolist()
        out = []
        for text, a, b in zip(texts, at, at[1:]):
            rest = [ids[i] for i in which[a + 1 : b]]
            whole = unsure and None in rest or any(t in text for t in self.added)
            out.append(self._whole(text) if whole else self._opening(text.partition(" ")[0]) + b"".join(rest))
        return out


@kept_by_worker
def encoder(path: str) -> Encoder:
    """This process's encoder; later tasks of a worker find its words known."""
    return Encoder(path)
