"""Subword ids and counts of whole Arrow columns of text.

Most words of a corpus recur, so each distinct word of a slice is encoded once and its ids
are spread over all its places with Arrow. That is exact where the tokenizer's own rules
split texts at white space first; tokenizers that don't get whole texts."""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickstats.llm.texts import slices, words

KNOWN_WORDS = 100_000
PART_CHARS = 1 << 16
#: Text whose words are looked up at a time: they take many times its bytes.
PART_BYTES = 1 << 20
TAIL = ".,;:!?%$&#*|"
#: Between a letter or digit and a space or line end, every byte-level tokenizer splits.
SAFE = re.compile(r"(?<=[0-9A-Za-z])(?=[ \n])")
#: White space before a space: such runs become tokens of their own.
RUN = r"[\s\v\pZ\x{85}\x{1c}-\x{1f}] "
WORD_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class Encoder:
    """A ``tokenizers`` file as a function of Arrow texts (null: empty), without special
    tokens at the ends. Their strings inside a text count as the library has it by default."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        before = rules["pre_tokenizer"] or {}
        plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        added = [t for t in rules["added_tokens"] if t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"])]
        steps = [s["type"] for s in (rules["normalizer"] or {}).get("normalizers", [])]
        #: Words keep the space before them.
        self.spaced = not added and not rules["normalizer"] and plain.items() <= before.items()
        #: White space is dropped and letters are lower-cased.
        self.bare = (
            not added
            and steps == ["NFC", "Replace", "Lowercase"]
            and [p["type"] for p in before.get("pretokenizers", [])] == ["Split", "ByteLevel"]
            and before["pretokenizers"][0]["pattern"] == {"Regex": WORD_RULE}
        )
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.letters = {b: 256 + k for k, b in enumerate(hidden)}
        #: Word k of ``known`` has the ids flat[ends[k]:ends[k + 1]]. An Arrow column takes a
        #: tenth of the memory of a dict, which holds only the words that are being added.
        self.known = pa.array([], pa.large_string())
        self.added: dict[str, int] = {}
        self.flat, self.ends = array("i"), array("q", [0])
        #: Whether a known word came again.
        self.again = np.zeros(0, bool)

    def _forget(self) -> None:
        """Keep only the words that came again since the last time."""
        kept = pa.array(np.flatnonzero(self.again))
        ids = pa.LargeListArray.from_arrays(np.array(self.ends, np.int64), np.array(self.flat, np.int32)).take(kept)
        self.known, self.again = self.known.take(kept), np.zeros(len(kept), bool)
        self.flat, self.ends = array("i", ids.flatten().to_numpy().tobytes()), array("q", ids.offsets.to_numpy().tobytes())

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): text i has ids[bounds[i]:bounds[i + 1]]."""
        column = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [self._ids(part["text"]) for part in slices(iter([column]), "text", PART_BYTES)]
        ids = np.concatenate([np.zeros(0, np.int32), *(i for i, _ in parts)])
        sizes = np.concatenate([np.zeros(1, np.int64), *(np.diff(b) for _, b in parts)])
        return ids, np.cumsum(sizes)

    def _ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = self._begin(texts)
        if not self.bare:
            lists = [self._whole(t) for t in texts.to_pylist()]
            return _joined(lists)
        # Lower-casing before accents are joined to their letters could change them.
        lower = pc.if_else(pc.match_substring_regex(texts, r"\p{M}"), texts, pc.ascii_lower(texts))
        codes, bounds, vocabulary = words(lower, lower=False)
        stems, tails = self._halves(vocabulary)
        flat, starts = np.array(self.flat, np.int32), np.array(self.ends, np.int64)
        halves = pa.LargeListArray.from_arrays(starts, flat).take(pa.array(np.stack([stems, tails], axis=1).ravel()))
        sizes = np.diff(starts)[stems] + np.diff(starts)[tails]
        each = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]), halves.flatten()).take(pa.array(codes))
        ends = np.concatenate([[0], np.cumsum(sizes[codes])])
        return each.flatten().to_numpy(), ends[bounds]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        texts = self._begin(texts)
        if not self.spaced:
            return np.array([len(self._whole(t)) for t in texts.to_pylist()], np.int64)
        runs = pc.match_substring_regex(texts, RUN)
        lists = pc.split_pattern(pc.if_else(runs, "", texts), " ")
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
        flat = lists.flatten().dictionary_encode()
        codes = flat.indices.to_numpy(zero_copy_only=False)
        first = flat.dictionary.take(pa.array(codes[bounds[:-1]]))
        space, nothing = (pa.scalar(x, flat.dictionary.type) for x in (" ", ""))
        spaced = self._sizes(pc.binary_join_element_wise(space, flat.dictionary, nothing))
        sizes = spaced[codes]
        sizes[bounds[:-1]] = self._sizes(first)
        totals = np.add.reduceat(sizes, bounds[:-1])
        for row in np.flatnonzero(runs.to_numpy(zero_copy_only=False)):
            totals[row] = len(self._whole(texts[row].as_py()))
        return totals

    def _begin(self, texts: pa.Array) -> pa.Array:
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        return pc.fill_null(texts.cast(pa.large_string()), "")

    def _whole(self, text: str) -> list[int]:
        """The ids of a text, which is encoded in parts where a byte-level tokenizer allows it."""
        parts, start = [], 0
        while (self.spaced or self.bare) and len(text) - start > PART_CHARS and (cut := SAFE.search(text, start + PART_CHARS)):
            parts.append(text[start : cut.start()])
            start = cut.start()
        parts.append(text[start:])
        return [i for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False) for i in e.ids]

    def _sizes(self, words: pa.Array) -> np.ndarray:
        stems, tails = self._halves(words)
        sizes = np.diff(np.array(self.ends, np.int64))
        return sizes[stems] + sizes[tails]

    def _halves(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The places of each word without the punctuation after its letters, and of that
        punctuation, so that a word is encoded once whatever follows it."""
        stems = pc.utf8_rtrim(words, characters=TAIL)
        apart = pc.and_(pc.not_equal(stems, words), pc.utf8_is_alpha(pc.utf8_ltrim(stems, characters=" ")))
        tails = pc.replace_substring_regex(pc.if_else(apart, words, ""), f"^[^{TAIL}]*", "").dictionary_encode()
        places = self._places(pa.concat_arrays([pc.if_else(apart, stems, words), tails.dictionary]))
        return places[: len(words)], places[len(words) :][tails.indices.to_numpy()]

    def _places(self, words: pa.Array) -> np.ndarray:
        places = pc.fill_null(pc.index_in(words, value_set=self.known), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(places < 0)
        self.again[places[places >= 0]] = True
        for k, word in zip(new, words.take(pa.array(new)).to_pylist()):
            places[k] = self.added[word] if word in self.added else self._add(word)
        self.known = pa.concat_arrays([self.known, pa.array(list(self.added), pa.large_string())])
        self.again = np.append(self.again, np.zeros(len(self.added), bool))
        self.added = {}
        return places

    def _add(self, word: str) -> int:
        """Encode a new word; punctuation after letters and single line ends are apart."""
        ids: list[int] | array
        if word[-1:] in TAIL and word and (stem := word.rstrip(TAIL)).strip(" ").isalpha():
            ids = self._of(stem) + self._of(word[len(stem) :])
        elif self.spaced and "\n" in word and all(lines := word.split("\n")) and lines[0] != " ":
            ids = sum((self._of("\n") + self._of(x) for x in lines[1:]), self._of(lines[0]))
        else:
            ids = self._encode(word) if word else []
        flat, place = self.flat, len(self.ends) - 1
        flat.fromlist(ids) if isinstance(ids, list) else flat.extend(ids)
        self.ends.append(len(flat))
        self.added[word] = place
        return place

    def _of(self, word: str) -> array:
        place = self.added.get(word)
        place = self._add(word) if place is None else place
        return self.flat[self.ends[place] : self.ends[place + 1]]

    def _encode(self, word: str) -> list[int]:
        body = word[1:] if self.spaced and word[:1] == " " else word
        if body.isascii() and body.isalpha() and (self.spaced or body.islower()):
            # One piece for the model: letters alone, and nothing for the rules to change.
            return [t.id for t in self.model.tokenize(word.replace(" ", "Ġ"))]
        if not self.spaced and body.isalpha() and body == body.lower() and max(body) < "ɐ":
            spelled = body.encode().decode("latin-1").translate(self.letters)
            return [t.id for t in self.model.tokenize(spelled)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids


def _joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))]).astype(np.int64)
    return np.fromiter((i for x in lists for i in x), np.int32, bounds[-1]), bounds
