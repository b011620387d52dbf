"""Byte-pair encoding of whole texts and decoding of token ids.

A word's symbols form a doubly linked list. A priority queue holds the mergeable
neighbours by merge rank, then position; entries whose symbols have changed
since are skipped. Decoding looks up each id's vocabulary string.

The vocabulary is a tokenizer JSON file with a ``BPE`` model, read once by each
Python worker from text that the driver passes along, so only the driver needs
the file.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewyield.llm.common import read_table

# Words kept with their ids in a worker, and the longest word worth keeping.
CACHED_WORDS, CACHED_LENGTH = 400_000, 40


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    kept = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in kept else chr(next(spare)) for b in range(256)]


class WordIds(dict):
    """Ids by word as packed 32-bit numbers, filled on demand and emptied when full."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.encode(word)).tobytes()
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class Bpe:
    """Encoder and decoder for one tokenizer file.

    Supports normalisers NFC, Replace and Lowercase, one Split that keeps what
    its pattern matches, and byte-level symbols with an end-of-word suffix.
    """

    def __init__(self, spec: str):
        config = json.loads(spec)
        model = config["model"]
        self.vocab: dict[str, int] = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self.byte_ids = [self.vocab[c] for c in byte_symbols()]
        self.last_ids = [self.vocab[c + suffix] for c in byte_symbols()]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        # Rank and merged id by the ids of two neighbours.
        self.merges = {self.vocab[a] << 32 | self.vocab[b]: (rank, self.vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.added = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.strings = {i: s for s, i in chain(self.vocab.items(), self.added.items())}
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.steps = [self._normaliser(n) for n in (config["normalizer"] or {}).get("normalizers", [])]
        split = next(p for p in config["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        if split["behavior"] != "Removed" or not split["invert"] or config["decoder"] is not None:
            raise ValueError("unsupported tokenizer: expected a Split that keeps its matches and no decoder")
        self.words = self._pattern(split["pattern"]["Regex"])
        self.ids = WordIds(self.encode_word)

    @staticmethod
    def _pattern(text: str) -> regex.Pattern:
        # In tokenizer files \s is Unicode white space, without the control characters 1C to 1F.
        return regex.compile(text.replace(r"\s", r"\p{White_Space}"))

    def _normaliser(self, step: dict):
        if step["type"] == "NFC":
            return lambda s: unicodedata.normalize("NFC", s)
        if step["type"] == "Replace" and step["pattern"]["Regex"] == r"\s+" and step["content"] == " ":
            return lambda s: s  # white space never gets into a word, so its amount doesn't matter
        if step["type"] == "Replace":
            found, by = self._pattern(step["pattern"]["Regex"]), step["content"]
            return lambda s: found.sub(lambda _: by, s)
        if step["type"] == "Lowercase":
            # Character by character: a final capital sigma gets no special form.
            return lambda s: s.replace("Σ", "σ").lower()
        raise ValueError(f"unsupported normaliser {step['type']}")

    def encode_word(self, word: str) -> list[int]:
        data = word.encode("utf-8")
        n = len(data)
        ids = [self.byte_ids[b] for b in data[:-1]]
        ids.append(self.last_ids[data[-1]])
        if n == 1:
            return ids
        # Ids of two neighbours in one number, and rank and position in another, compare faster than tuples.
        merges, after, before = self.merges, list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [found[0] << 32 | i for i in range(n - 1) if (found := merges.get(ids[i] << 32 | ids[i + 1]))]
        heapq.heapify(queue)
        while queue:
            top = heapq.heappop(queue)
            i = top & 0xFFFFFFFF
            j = after[i]
            if ids[i] < 0 or j >= n:
                continue
            found = merges.get(ids[i] << 32 | ids[j])
            if not found or found[0] != top >> 32:  # stale: one of the two has been merged since
                continue
            ids[i], ids[j] = found[1], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if near := merges.get(ids[i] << 32 | ids[k]):
                    heapq.heappush(queue, near[0] << 32 | i)
            if (k := before[i]) >= 0 and (near := merges.get(ids[k] << 32 | ids[i])):
                heapq.heappush(queue, near[0] << 32 | k)
        return [x for x in ids if x >= 0]

    def encode(self, text: str) -> bytes:
        """Token ids of a text as packed 32-bit numbers."""
        parts = self.special.split(text) if any(a in text for a in self.added) else [text]
        out = []
        for part in parts:
            if part in self.added:
                out.append(array("i", [self.added[part]]).tobytes())
            elif part:
                for step in self.steps:
                    part = step(part)
                out.extend(map(self.ids.__getitem__, self.words.findall(part)))
        return b"".join(out)

    def decode(self, ids) -> str:
        """Vocabulary strings in order, one space between: the file names no decoder that would join them."""
        return " ".join(map(self.strings.__getitem__, ids))


@lru_cache(maxsize=2)
def _loaded(spec: str) -> Bpe:
    return Bpe(spec)


def read_spec(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def _encoded(texts: pa.Array, bpe: Bpe) -> pa.Array:
    ids = [bpe.encode(t.as_py() or "") for t in texts]
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def _decoded(rows: pa.Array, bpe: Bpe) -> pa.Array:
    # Through numpy: Arrow's own conversion to Python numbers takes ten times as long.
    return pa.array([bpe.decode(r.values.to_numpy(zero_copy_only=False).tolist() if r.is_valid else ()) for r in rows],
                    pa.string())


def encode_column(text: Column, spec: str) -> Column:
    """Token ids of a text column as ``array<int>``; a null text encodes as an empty one."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encoded(texts, _loaded(spec))
    return encode(text)


def decode_column(ids: Column, spec: str) -> Column:
    """Text of an ``array<int>`` column of token ids; null ids decode as an empty text."""
    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return _decoded(rows, _loaded(spec))
    return decode(ids)


def encode_and_decode(docs: DataFrame, spec: str) -> DataFrame:
    """``docs`` with columns ``token_ids`` and ``decoded`` of its ``text``; columns of those names are replaced.

    One function does both. As two columns, Spark would run them in one step and
    encode every text twice, once for each.
    """
    @F.arrow_udf("token_ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        bpe = _loaded(spec)
        ids = _encoded(texts, bpe)
        return pa.StructArray.from_arrays([ids, _decoded(ids, bpe)], ["token_ids", "decoded"])

    return docs.withColumn("token_ids", both(F.col("text"))).withColumns(
        {"token_ids": F.col("token_ids.token_ids"), "decoded": F.col("token_ids.decoded")})


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(encoded: DataFrame) -> list[Column]:
    """Count and SHA-256 of ids and decoded text, to compare encodings without moving them."""
    return [F.size("token_ids").cast("long").alias("n_tokens"),
            F.sha2(F.array_join(encoded["token_ids"].cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
            F.sha2(encoded["decoded"].cast("binary"), 256).alias("decoded_sha256")]


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of every document's whole text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = encode_and_decode(docs, read_spec(default_tokenizer()))
    return encoded.select("doc_id", *token_digests(encoded))
