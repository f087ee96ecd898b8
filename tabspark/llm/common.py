"""Reading tables, splitting texts into words and loading tokenizers."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabspark.session import ensure_work_dir

LOWER_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)

SPACED_WORDS = re.compile(r"\s*\S+|\s+")
SEPARATORS = re.compile(r"[\x1c-\x1f]")

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def bound_batches(spark: SparkSession) -> None:
    """Hands rows to Python in batches of a few megabytes, however long the texts are; a limit that the session has stays."""
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder; makes sure that jobs have a folder for checkpoints and get batches of bounded size."""
    ensure_work_dir(spark)
    bound_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def letter_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().translate(LOWER_WORDS).split()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Token ids of whole texts, with the ids of recurring words remembered.

    These tokenizers never join a character to white space after it, so a text
    may be cut before white space without changing its ids. Texts with the
    separators \\x1c to \\x1f, which are not white space to every library, are
    encoded in one piece.
    """

    MOST_WORDS = 300_000
    LONGEST_WORD = 100
    GROUP_CHARS = 2_000_000

    def __init__(self, path: str) -> None:
        self.path = path
        self.known: dict[str, bytes] = {}

    @cached_property
    def tokenizer(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, text: str) -> list[str]:
        return SPACED_WORDS.findall(text)

    def _encode_group(self, texts: list[str], end: bytes) -> list[bytes]:
        split = [[] if SEPARATORS.search(t) else self._words(t) for t in texts]
        words = set(chain.from_iterable(split))
        new = list(words.difference(self.known))
        self.known.update(zip(new, self._encode(new)))
        ids = [b"".join([*map(self.known.__getitem__, s), end]) if s or not t else self._encode([t])[0] + end
               for t, s in zip(texts, split)]
        if len(self.known) > self.MOST_WORDS:  # frequent words are among those of the last group
            self.known = {w: self.known[w] for w in words}
        for word in new:
            if len(word) > self.LONGEST_WORD:
                self.known.pop(word, None)
        return ids

    def encode_all(self, texts: Iterable[str | None], end_id: int) -> Iterator[np.ndarray]:
        """Each text's ids (null: empty), then ``end_id``; new words of neighbouring texts are encoded together."""
        end, group, size = array("I", [end_id]).tobytes(), [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= self.GROUP_CHARS:
                yield from (np.frombuffer(ids, "<u4") for ids in self._encode_group(group, end))
                group, size = [], 0
        yield from (np.frombuffer(ids, "<u4") for ids in self._encode_group(group, end))

    def encode(self, text: str | None, end_id: int) -> np.ndarray:
        return next(self.encode_all([text], end_id))


class SpacelessTextEncoder(TextEncoder):
    """Token ids of whole texts for vocabularies that ignore case and white space and cut words as ``WORDS`` does.

    Text of ASCII, western European letters and common punctuation is cut into
    parts here (runs of letters, digits, runs of other characters). Parts need
    no more cutting or normalising, so they skip these steps of the tokenizer;
    there are far fewer of them than words. All other words take every step.
    """

    MOST_WORDS = 600_000
    WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    BYTES = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
    NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
    WORD_END = "</w>"
    PLAIN = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ\u2010-\u2027\u2030-\u205e]*")
    PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-zß-öø-ÿ0-9]+")
    PARTS_AT_ONCE = 1_000

    @classmethod
    def fits(cls, spec: dict) -> bool:
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers")
        cut = {"type": "Split", "pattern": {"Regex": cls.WORDS}, "behavior": "Removed", "invert": True}
        return steps == [cut, cls.BYTES] and (spec["normalizer"] or {}).get("normalizers") == cls.NORMALIZERS and all(
            t["content"].startswith("<|") for t in spec["added_tokens"]) and spec["model"].get("end_of_word_suffix") == cls.WORD_END

    @cached_property
    def part_tokenizer(self):
        """The same vocabulary and merges for parts with a space between them."""
        from tokenizers import Tokenizer, pre_tokenizers

        tokenizer = Tokenizer(self.tokenizer.model)
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        return tokenizer

    @cached_property
    def ends_part(self) -> np.ndarray:
        """Per id, whether it's the last one of a part."""
        vocab = self.part_tokenizer.get_vocab()
        ends = np.zeros(max(vocab.values()) + 1, bool)
        ends[[i for word, i in vocab.items() if word.endswith(self.WORD_END)]] = True
        return ends

    def _is_plain(self, text: str) -> bool:
        return self.PLAIN.fullmatch(text) is not None and "<|" not in text  # special tokens start with <|

    def _words(self, text: str) -> list[str]:
        if self._is_plain(text):
            return self.PARTS.findall(text.lower())
        return [p for w in text.split() for p in (self.PARTS.findall(w.lower()) if self._is_plain(w) else [w])]

    def _encode_parts(self, parts: list[str]) -> Iterator[bytes]:
        lines = [" ".join(parts[at:at + self.PARTS_AT_ONCE]) for at in range(0, len(parts), self.PARTS_AT_ONCE)]
        for line in self.part_tokenizer.encode_batch_fast(lines, add_special_tokens=False):
            ids = np.array(line.ids, "<u4")
            ends, data = (4 * np.flatnonzero(self.ends_part[ids]) + 4).tolist(), ids.tobytes()
            yield from (data[a:b] for a, b in zip([0, *ends], ends))

    def _is_part(self, text: str) -> bool:
        return self._is_plain(text) and self.PARTS.findall(text.lower()) == [text]

    def _encode(self, texts: list[str]) -> list[bytes]:
        known = [*map(self._is_part, texts)]
        parts = self._encode_parts([t for t, p in zip(texts, known) if p])
        others = iter(super()._encode([t for t, p in zip(texts, known) if not p]))
        return [next(parts if p else others) for p in known]


class ByteTextEncoder(TextEncoder):
    """Token ids of whole texts for plain byte-level vocabularies, by a faster encoder with the same merges."""

    WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, path: str, spec: dict) -> None:
        import tiktoken

        super().__init__(path)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # Such files write bytes as printable characters: most stand for themselves, the rest follow from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        ranks = {bytes(map(byte_of.__getitem__, word)): i for word, i in spec["model"]["vocab"].items() if word not in special}
        self.fast = tiktoken.Encoding(os.path.basename(path), pat_str=self.WORDS, mergeable_ranks=ranks, special_tokens=special)

    def encode_all(self, texts: Iterable[str | None], end_id: int) -> Iterator[np.ndarray]:
        for text in texts:
            try:
                yield np.append(self.fast.encode_to_numpy(text or "", allowed_special="all"), np.uint32(end_id)).astype("<u4")
            except ValueError:  # runs of a million spaces are too long for its word pattern
                yield from super().encode_all([text], end_id)


@lru_cache(maxsize=4)
def load_encoder(path: str) -> TextEncoder:
    """One encoder per vocabulary and worker process."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    merges = [m if isinstance(m, str) else " ".join(m) for m in spec["model"]["merges"]]
    vocab = spec["model"]["vocab"]
    # The faster encoder merges by id, which must therefore rise with the place in the list of merges.
    in_order = [vocab[m.replace(" ", "", 1)] for m in merges] == list(range(256, 256 + len(merges)))
    steps = spec["pre_tokenizer"]
    plain = steps["type"] == "ByteLevel" and steps["use_regex"] and not steps["add_prefix_space"] and not spec["normalizer"]
    if in_order and plain:
        return ByteTextEncoder(path, spec)
    return SpacelessTextEncoder(path) if SpacelessTextEncoder.fits(spec) else TextEncoder(path)
