"""Tokenization and parsing for the chat template ``<turn>role<text>content</turn>``.

Roles and texts are escaped by doubling backslashes and inserting one after the ``<`` of each
control string. This is reversible, and ensures control strings appear only as template delimiters.
"""

import base64
import re
from pathlib import Path

import tiktoken

OPEN, BODY, CLOSE = CONTROL_STRINGS = "<turn>", "<text>", "</turn>"
TRAINED_ROLE = "assistant"
# Pre-tokenizer pattern used by GPT-2-style byte-level vocabularies.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Encode long texts in chunks, because the encoder backtracks over runs of whitespace.
_MAX_CHUNK_CHARS = 100_000
_ESCAPE_PATTERN = re.compile(r"\\|<(?=/?turn>|text>)")
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """Escape backslashes and control strings in ``text``."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into ``(role, text)`` pairs."""
    turns = (
        turn.removeprefix(OPEN).split(BODY) for turn in formatted.split(CLOSE)[:-1]
    )
    return [(unescape(role), unescape(text)) for role, text in turns]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a byte-level vocabulary in tiktoken format as a token-to-rank mapping."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class ChatTokenizer:
    """Tokenizer for chat turns. Control strings use the three ids after the base vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        first_control_id = max(ranks.values()) + 1
        self._control = {
            token: first_control_id + i for i, token in enumerate(CONTROL_STRINGS)
        }
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._control,
        )

    def encode_turn(self, role: str, text: str) -> tuple[list[int], list[bool]]:
        """Return a turn's token ids and a loss mask that is true only for assistant text."""
        header = [self._control[OPEN], *self._encode(role), self._control[BODY]]
        body = self._encode(text)
        loss_mask = [False] * len(header) + [role == TRAINED_ROLE] * len(body) + [False]
        return [*header, *body, self._control[CLOSE]], loss_mask

    def decode(self, ids: list[int]) -> str:
        """Decode token ids to template-formatted text."""
        return self._encoding.decode(ids, errors="strict")

    def _encode(self, text: str) -> list[int]:
        escaped, ids = escape(text), []
        for start in range(0, len(escaped), _MAX_CHUNK_CHARS):
            ids += self._encoding.encode_ordinary(
                escaped[start : start + _MAX_CHUNK_CHARS]
            )
        return ids
