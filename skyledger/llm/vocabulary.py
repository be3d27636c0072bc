"""Load published byte-level BPE vocabularies from tiktoken rank files. No vocabulary is trained or bundled here."""

import base64
import os
from collections.abc import Sequence
from pathlib import Path

import tiktoken

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ENGLISH = "byte_bpe_50k.tiktoken"
MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"

# The split pattern these vocabularies were trained with. Its `\s+(?!\S)` branch is rewritten to match in chunks,
# which is equivalent but does not overflow the regex engine's stack on a million whitespace characters.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256})*\s{1,256}(?!\S)|\s+"


def read_ranks(file: str) -> dict[bytes, int]:
    """Read the mapping from token bytes to token id. A bare file name is resolved against ``TOKENIZER_DIR``.

    Only the driver reads the file; operators broadcast the fixed-size vocabulary.
    """
    path = Path(file)
    if path.name == file:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"give the path of {file} or set {TOKENIZER_DIR_ENV_VAR} to its folder"
            )
        path = Path(os.environ[TOKENIZER_DIR_ENV_VAR]) / file
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }


def build_tokenizer(
    ranks: dict[bytes, int], special_tokens: Sequence[str] = ()
) -> tiktoken.Encoding:
    """Build a tokenizer, assigning special tokens the ids that follow the highest rank."""
    special_token_ids = {
        token: token_id
        for token_id, token in enumerate(special_tokens, max(ranks.values()) + 1)
    }
    return tiktoken.Encoding(
        "corpus",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_token_ids,
    )
