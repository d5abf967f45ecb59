"""Token ids of whole texts, encoded chunk by chunk with a cache that outlives tasks.

Byte-pair merges never cross from a non-space character to a following white
space, so a text's ids are the joined ids of its chunks (white space and the
word after it). Words repeat, and most chunks are found in the cache.
"""

from __future__ import annotations

import base64
import json
import os
import re
import sys
import types
from array import array
from collections.abc import Callable
from typing import NamedTuple

# The characters of Unicode's White_Space property, which tokenizers split on.
SPACES = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
          "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
CHUNKS = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Words of small Latin letters, which no normalizer changes and no pattern for letters splits.
LETTERS = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+")
#: Marks that never share a token with a letter before them.
MARKS = ".,;:!?#$%*"

#: Chunks that a worker process remembers, about 200 bytes each: the first ones for good, and
#: later ones until there are as many again as RECENT.
CACHE_SIZE, RECENT = 600_000, 200_000

#: How word vocabularies split texts, and the normalizers that leave words of LETTERS alone.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
HARMLESS = [("NFC", None), ("Replace", {"Regex": r"\s+"}), ("Lowercase", None)]

#: How byte-level vocabularies in rank files split texts before merging.
RANK_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def worker_store() -> dict:
    """A dictionary that lives as long as the Python worker process.

    Functions are sent to workers by value, so their module's own globals are
    made anew for every task; a module registered by name is not.
    """
    name = "mixweek_worker_store"
    module = sys.modules.setdefault(name, types.ModuleType(name))
    return module.__dict__.setdefault("values", {})


def tokenizer_folder() -> str:
    """The folder of tokenizer files that the environment names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("TOKENIZER_DIR is not set; pass the path of a tokenizer file")
    return folder


class Definition(NamedTuple):
    """A tokenizer file's content, read on the driver and sent along with the work."""
    name: str
    content: str


class ChunkEncoder:
    """Ids of texts, as little-endian unsigned 32-bit integers.

    Reads files of the ``tokenizers`` library (.json) and byte-level rank files
    (.tiktoken), whose end-of-text mark gets the first free id.
    """

    def __init__(self, definition: Definition):
        self.cache: dict[str, bytes] = {}
        self.recent: list[str] = []
        self.small_letters = self.drops_spaces = False
        if definition.name.endswith(".tiktoken"):
            import tiktoken
            ranks = {base64.b64decode(word): int(rank)
                     for word, rank in map(str.split, definition.content.splitlines())}
            coder = tiktoken.Encoding(definition.name, pat_str=RANK_PATTERN, mergeable_ranks=ranks,
                                      special_tokens={"<|endoftext|>": len(ranks)})
            self.encode_all = lambda chunks: [
                coder.encode(c, allowed_special="all") if "<|" in c else coder.encode_ordinary(c) for c in chunks]
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer
            coder = Tokenizer.from_str(definition.content)
            self.small_letters = '"Lowercase"' in definition.content
            encode = lambda chunks: [
                found.ids for found in coder.encode_batch_fast(chunks, add_special_tokens=False)]
            merge = letter_merger(coder, definition.content)
            self.encode_all = encode if merge is None else lambda chunks: encode_mixed(chunks, merge, encode)
        # Some vocabularies leave no trace of white space, so that words alone are enough.
        bare, *spaced = self.encode_all(["a", " a", "\n\t a "])
        self.drops_spaces = all(ids == bare for ids in spaced)

    @classmethod
    def shared(cls, definition: Definition) -> ChunkEncoder:
        """This worker process's encoder for a tokenizer definition."""
        store, key = worker_store(), ("chunks", definition.name, hash(definition.content))
        if key not in store:
            store[key] = cls(definition)
        return store[key]

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if self.small_letters and "<|" not in text:
            text = text.encode().lower().decode()  # A-Z only, so that more chunks are equal
        # Python's own split also takes the four separators from FS to US for white space.
        plain = self.drops_spaces and not SEPARATORS.search(text)
        chunks = text.split() if plain else CHUNKS.findall(text)
        if len(self.recent) > RECENT:
            for chunk in self.recent:
                self.cache.pop(chunk, None)
            self.recent = []
        found = list(map(self.cache.get, chunks))
        if None in found:
            self._learn({chunk for chunk, ids in zip(chunks, found) if ids is None})
            found = map(self.cache.__getitem__, chunks)
        return b"".join(found)

    def _learn(self, missing: set[str]) -> None:
        before = len(self.cache)
        # Marks after a letter never share a token with it, so that a word needs encoding once.
        stems = {c: stem for c in missing if c[-1] in MARKS and (stem := c.rstrip(MARKS))[-1:].isalpha()}
        wanted = list({stems.get(c, c) for c in missing}.union(c[len(s):] for c, s in stems.items())
                      .difference(self.cache))
        for chunk, ids in zip(wanted, self.encode_all(wanted)):
            self.cache[chunk] = array("I", ids).tobytes()
        for chunk, stem in stems.items():
            self.cache[chunk] = self.cache[stem] + self.cache[chunk[len(stem):]]
        if before >= CACHE_SIZE:
            self.recent += [*wanted, *stems]


def letter_merger(coder, content: str) -> Callable[[str], list[int]] | None:
    """A function for the ids of one word of ``LETTERS``, straight from the merges.

    It saves the normalizers and patterns, which take most of a short word's
    time. None if the tokenizer may treat such words in another way.
    """
    from tokenizers import pre_tokenizers
    rules = json.loads(content)
    normalizer, splitter = rules.get("normalizer") or {}, rules.get("pre_tokenizer") or {}
    changes = [(n["type"], n.get("pattern")) for n in normalizer.get("normalizers", [normalizer]) if n]
    steps = splitter.get("pretokenizers", [])
    if not (all(c in HARMLESS for c in changes) and len(steps) == 2
            and steps[0].get("pattern") == {"Regex": WORD_PATTERN} and steps[0]["behavior"] == "Removed"
            and steps[0]["invert"] and steps[1]["type"] == "ByteLevel"
            and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"]
            and not any(LETTERS.search(t["content"]) and "<|" not in t["content"] for t in rules["added_tokens"])):
        return None
    to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    spelled = {k: to_bytes.pre_tokenize_str(chr(k))[0][0] for k in range(0xdf, 0x100)}
    tokenize = coder.model.tokenize
    return lambda word: [t.id for t in tokenize(word if word.isascii() else word.translate(spelled))]


def encode_mixed(chunks: list[str], merge: Callable, encode: Callable) -> list[list[int]]:
    """Ids of chunks: words of ``LETTERS`` by ``merge``, all others together by ``encode``."""
    plain = list(map(LETTERS.fullmatch, chunks))
    others = iter(encode([c for c, letters in zip(chunks, plain) if not letters]))
    return [merge(c) if letters else next(others) for c, letters in zip(chunks, plain)]


def read_definition(path: str) -> Definition:
    with open(path, encoding="utf-8") as file:
        return Definition(os.path.basename(path), file.read())
