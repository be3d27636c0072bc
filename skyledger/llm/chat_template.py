"""The chat template: each turn is ``<|im_start|>``, the role, a newline, the text, ``<|im_end|>`` and a newline.

Roles and texts are escaped to prevent special token injection. In a text, a backslash is inserted into ``<|`` and into
any sequence that already looks escaped, so escaping is reversible and other text is unchanged. Roles are
percent-encoded.
"""

import re
from typing import NamedTuple
from urllib.parse import quote, unquote

from skyledger.llm.vocabulary import build_tokenizer

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINABLE_ROLE = "assistant"

_TURN_REGEX = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


def escape(text: str) -> str:
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into the original role and text of each turn."""
    return [
        (unquote(role), unescape(text)) for role, text in _TURN_REGEX.findall(formatted)
    ]


class EncodedTurn(NamedTuple):
    token_ids: list[int]
    loss_mask: list[bool]


class ChatTokenizer:
    """Encodes each turn independently, so that a turn has the same tokens in every conversation."""

    def __init__(self, ranks: dict[bytes, int]):
        self._tokenizer = build_tokenizer(ranks, (TURN_START, TURN_END))
        self._opening = [self._tokenizer.encode_single_token(TURN_START)]
        self._closing = [
            self._tokenizer.encode_single_token(TURN_END),
            *self._tokenizer.encode_ordinary("\n"),
        ]

    def encode(self, role: str, text: str) -> EncodedTurn:
        """Tokenize one turn. The loss mask is true only for the text of an assistant turn."""
        header = self._opening + self._tokenizer.encode_ordinary(quote(role) + "\n")
        body = self._tokenizer.encode_ordinary(escape(text))
        mask = (
            [False] * len(header)
            + [role == TRAINABLE_ROLE] * len(body)
            + [False] * len(self._closing)
        )
        return EncodedTurn(header + body + self._closing, mask)

    def decode(self, token_ids: list[int]) -> str:
        return self._tokenizer.decode(token_ids)
