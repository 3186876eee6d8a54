"""Byte-pair encoding and decoding with a vocabulary in the ``tokenizers`` JSON format.

Text is split by the normaliser and pre-tokenizer defined in the file. BPE merges are applied here,
using a priority queue of adjacent symbol pairs over a doubly linked list, so a piece of n symbols
takes O(n log n) time.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers, which trainers
can read directly and Spark can slice and hash without unpacking.
"""

import json
import os
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rosterloom.llm.arrays import to_list_array, pack_column, unpack_column
from rosterloom.llm.batches import Batches, map_batches, split_batches
from rosterloom.llm.frames import to_valid_utf8

ID_BYTES = 4
_PORTION_BYTES = 2 << 20
# These limits cap each worker's word cache at about 100 MB.
_CACHED_WORDS, _CACHED_WORD_CHARS = 600_000, 32
_MERGED = -1
# Pre-tokenizer pattern that drops whitespace and never matches across it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Equivalent pattern for short printable Latin-1 words, with explicit letter and number classes.
_LATIN_1 = re.compile("[!-~¡-ÿ]{1,256}")
_LETTERS = "a-zªµºß-öø-ÿ"
_NUMBERS = "0-9²³¹¼-¾"
_LATIN_1_PIECES = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^{_LETTERS}{_NUMBERS}]+"
)
# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + offset): byte
    for offset, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}
_SPELLING = "".join(sorted(_BYTE_OF, key=_BYTE_OF.get))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def merge_symbols(
    symbols: list[int], merges: Mapping[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Merge the lowest-ranked pair, leftmost first on ties, until no merge applies.

    ``merges`` maps a pair of ids to its rank and merged id. ``symbols`` is mutated, so do not
    reuse it.
    """
    num_symbols, get_merge = len(symbols), merges.get
    heap = [
        (merge, pos)
        for pos, merge in enumerate(map(get_merge, pairwise(symbols)))
        if merge
    ]
    heapify(heap)
    # Both ends of the linked list point to this trailing sentinel.
    symbols.append(_MERGED)
    prev_pos = list(range(-1, num_symbols))
    next_pos = list(range(1, num_symbols + 1))
    while heap:
        merge, pos = heappop(heap)
        right = next_pos[pos]
        if get_merge((symbols[pos], symbols[right])) is not merge:
            continue  # An earlier merge has made this entry stale.
        symbols[pos], symbols[right] = merge[1], _MERGED
        left, right = prev_pos[pos], next_pos[right]
        next_pos[pos], prev_pos[right] = right, pos
        if candidate := get_merge((symbols[left], merge[1])):
            heappush(heap, (candidate, left))
        if candidate := get_merge((merge[1], symbols[right])):
            heappush(heap, (candidate, pos))
    return [symbol for symbol in symbols if symbol != _MERGED]


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _to_byte_level(piece: str) -> str:
    return piece.encode().decode("latin-1").translate(_SPELLING)


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    pre_tokenizers = _get_component_steps(spec["pre_tokenizer"], "pretokenizers")
    if (
        model["type"] != "BPE"
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or not any(step["type"] == "ByteLevel" for step in pre_tokenizers)
        or any(token[flag] for token in spec["added_tokens"] for flag in flags)
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")


def _encodes_words_independently(spec: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the whole text."""
    pre_tokenizer = _get_component_steps(spec["pre_tokenizer"], "pretokenizers")[0]
    whitespace_normalizer = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    return (
        (
            pre_tokenizer.get("pattern"),
            pre_tokenizer.get("behavior"),
            pre_tokenizer.get("invert"),
        )
        == ({"Regex": _WORD_PATTERN}, "Removed", True)
        and all(len(token["content"].split(" ")) == 1 for token in spec["added_tokens"])
        and all(token["content"].isprintable() for token in spec["added_tokens"])
        and all(
            step == whitespace_normalizer or step["type"] in ("NFC", "Lowercase")
            for step in _get_component_steps(spec["normalizer"], "normalizers")
        )
    )


class Codec:
    """BPE encoder and decoder for one vocabulary, with a per-worker cache of encoded words."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        self._library = Tokenizer.from_str(source)
        self._by_word = _encodes_words_independently(spec)
        self._known = {}
        self._ids = ids = model["vocab"]
        self._suffix = model["end_of_word_suffix"] or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)
        }
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # Without a decoder, the raw token strings are joined with spaces.
        self._separator = b"" if spec["decoder"] else b" "
        to_bytes = (
            (lambda token: bytes(map(_BYTE_OF.get, token)))
            if spec["decoder"]
            else str.encode
        )
        id_to_bytes = {
            ids[token]: to_bytes(token) for token in ids.keys() - self._special.keys()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        # Out-of-range ids map to the trailing null entry.
        self._strings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's packed token ids, encoding each distinct word once where possible."""
        if not self._by_word:
            return pa.array(map(self._encode_text, texts.to_pylist()), pa.binary())
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, distinct_words))
        ids = [
            cached or self._encode_word(word)
            for word, cached in zip(distinct_words, ids)
        ]
        if len(self._known) > _CACHED_WORDS:
            # Evict the newest entries first, since frequent words tend to be cached early.
            while len(self._known) > _CACHED_WORDS * 3 // 4:
                self._known.popitem()
        data, offsets = unpack_column(pa.array(ids, pa.binary()).take(words.indices))
        return pack_column(data, offsets[word_lists.offsets.to_numpy()])

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row's ids by concatenating their token strings. Unknown ids are skipped."""
        ids, offsets = unpack_column(packed_ids, "<u4")
        tokens = self._strings.take(np.minimum(ids, len(self._strings) - 1))
        if tokens.null_count:
            unknown_idx = np.flatnonzero(
                tokens.is_null().to_numpy(zero_copy_only=False)
            )
            tokens = tokens.drop_null()
            offsets = offsets - np.searchsorted(unknown_idx, offsets)
        joined = pc.binary_join(to_list_array(tokens, offsets), self._separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_word(self, word: str) -> bytes:
        if not _LATIN_1.fullmatch(word) or self._around_special.search(word):
            return self._remember(word, self._encode_text(word))
        # Fast path: Latin-1 is already in NFC, and pre-tokenizing it here is far cheaper.
        packed_ids = b""
        for piece in _LATIN_1_PIECES.findall(word.lower()):
            ids = self._known.get(piece)
            if ids is None:
                byte_level_piece = piece if piece.isascii() else _to_byte_level(piece)
                ids = self._remember(piece, _pack_ids(self._merge(byte_level_piece)))
            packed_ids += ids
        return self._remember(word, packed_ids)

    def _remember(self, word: str, ids: bytes) -> bytes:
        if len(word) <= _CACHED_WORD_CHARS:
            self._known[word] = ids
        return ids

    def _encode_text(self, text: str) -> bytes:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        ids = []
        for segment in self._around_special.split(text):
            if segment in self._special:
                ids.append(self._special[segment])
                continue
            normalized = normalizer.normalize_str(segment) if normalizer else segment
            for piece, _ in pre_tokenizer.pre_tokenize_str(normalized):
                ids += self._merge(piece)
        return _pack_ids(ids)

    def _merge(self, piece: str) -> list[int]:
        symbols = [
            *map(self._ids.__getitem__, piece[:-1]),
            self._ids[piece[-1] + self._suffix],
        ]
        return merge_symbols(symbols, self._merges)


class LibraryCodec(Codec):
    """Codec that produces the same ids but delegates merges to the ``tokenizers`` library."""

    def __init__(self, source: str):
        super().__init__(source)
        self._tokenize = self._library.model.tokenize

    def _merge(self, piece: str) -> list[int]:
        return [token.id for token in self._tokenize(piece)]


def _share(df: DataFrame, vocab_path: str) -> Broadcast:
    source = Path(vocab_path).read_text(encoding="utf-8")
    _check_supported(json.loads(source))
    return df.sparkSession.sparkContext.broadcast({"source": source})


def _get_cached_codec(vocab_broadcast: Broadcast, codec_cls: type[Codec]) -> Codec:
    # Workers reuse broadcast values across tasks, so the codec and its cache are reused too.
    if "codec" not in vocab_broadcast.value:
        vocab_broadcast.value["codec"] = codec_cls(vocab_broadcast.value["source"])
    return vocab_broadcast.value["codec"]


def encode(
    docs: DataFrame,
    vocab_path: str,
    round_trip: bool = False,
    codec: type[Codec] = Codec,
) -> DataFrame:
    """Tokenize each row's full ``text``, returning ``doc_id`` and packed ``token_ids``.

    Requires no shuffle. ``vocab_path`` is read on the driver. No special tokens are added, but any
    that appear in the text are encoded as such. ``round_trip`` adds the ``decoded`` text in the
    same pass. Null text yields no tokens; null and duplicate document ids are passed through.
    """
    vocab_broadcast = _share(docs, vocab_path)

    def encode_batches(batches: Batches) -> Iterator[list]:
        worker_codec = _get_cached_codec(vocab_broadcast, codec)
        for batch in split_batches(batches, "text", _PORTION_BYTES):
            ids = worker_codec.encode(batch["text"])
            yield [
                batch["doc_id"],
                ids,
                *([worker_codec.decode(ids)] if round_trip else []),
            ]

    schema = "doc_id bigint, token_ids binary" + (
        ", decoded string" if round_trip else ""
    )
    return map_batches(docs.select("doc_id", to_valid_utf8()), encode_batches, schema)


def decode(tokens: DataFrame, vocab_path: str) -> DataFrame:
    """Decode packed ``token_ids``, returning ``doc_id`` and ``decoded`` (empty for null input)."""
    vocab_broadcast = _share(tokens, vocab_path)

    def decode_batches(batches: Batches) -> Iterator[list]:
        worker_codec = _get_cached_codec(vocab_broadcast, Codec)
        for batch in split_batches(batches, "token_ids", _PORTION_BYTES):
            yield [batch["doc_id"], worker_codec.decode(batch["token_ids"])]

    return map_batches(
        tokens.select("doc_id", "token_ids"),
        decode_batches,
        "doc_id bigint, decoded string",
    )
