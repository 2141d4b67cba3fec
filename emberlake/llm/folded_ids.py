"""Token ids of whole texts under a tokenizer that folds case and drops blanks.

Such a tokenizer (a ``tokenizers`` file with word ends) first cuts the lower-case
text into units: runs of letters, single digits, runs of other signs, and short
endings after an apostrophe.  The ids of a unit do not depend on its neighbours, so
they are computed once per task and looked up afterwards.  Texts made of Latin letters
and common signs are cut here.  Others are cut at blanks only, and the tokenizer cuts
the rest.  Texts that spell one of its special tokens go through it whole.
"""

from __future__ import annotations

import os
import re

import numpy as np

from emberlake.llm.words import kept_by_worker

TOKENIZER_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
UNITS_AT_ONCE = 500

_LETTERS, _DIGITS, _BLANKS = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾", " \t\n\r\x0b\x0c\xa0"
# Characters whose class and lower case are beyond doubt, and the units they form.
PLAIN = re.compile("[\t-\r -~\xa0-\xac\xae-ÿ‐-‧]*")
UNITS = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{_LETTERS}]+|[{_DIGITS}]|[^{_BLANKS}{_LETTERS}{_DIGITS}]+")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class FoldedEncoder:
    def __init__(self, path: str, most_cached: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # The same merges for units that are cut and folded already.
        self.of_units = Tokenizer.from_file(path)
        self.of_units.normalizer = None
        self.of_units.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self.ends = np.zeros(self.tokenizer.get_vocab_size() + len(self.special), bool)
        self.ends[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith(WORD_END)]] = True
        self.most_cached = most_cached
        self.known: dict[str, bytes] = {}

    def _learn_units(self, units: list[str]) -> None:
        groups = [units[i : i + UNITS_AT_ONCE] for i in range(0, len(units), UNITS_AT_ONCE)]
        for group, found in zip(groups, self.of_units.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            past = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            data = ids.tobytes()
            self.known.update(zip(group, (data[a:b] for a, b in zip([0, *past], past)), strict=True))

    def _learn_words(self, words: list[str]) -> None:
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        parts, units, words = [], set(), set()
        for text in texts:
            text = text or ""
            if any(t in text for t in self.special):
                parts.append([text])
                words.add(text)
            elif PLAIN.fullmatch(text):
                parts.append(UNITS.findall(text.lower()))
                units.update(parts[-1])
            else:
                parts.append(text.split(" "))
                words.update(parts[-1])
        if len(self.known) + len(units) > self.most_cached:
            self.known.clear()
        self._learn_units([u for u in units if u not in self.known])
        self._learn_words([w for w in words if w not in self.known])
        return [b"".join(map(self.known.__getitem__, p)) for p in parts]


@kept_by_worker
def folded_encoder(path: str) -> FoldedEncoder:
    """This process's encoder; later tasks of a worker find its units known."""
    return FoldedEncoder(path)
