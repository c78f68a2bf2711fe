"""Byte-level BPE token ids for whole texts, from a tokenizer definition file."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache, partial

#: The split pattern of byte-level BPE vocabularies with 50,257 entries.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level BPE vocabulary: printable
    bytes stand for themselves, the others take the code points from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[str], list[int]]:
    """A function from a text to its token ids. No special tokens are put around the text,
    but where it holds the string of an added token, that becomes the token's id.

    ``path`` is the JSON definition of a byte-level BPE tokenizer. Where each merge's
    result has the next id after the bytes, which makes ids and merge ranks agree, the
    ids come from ``tiktoken``, about six times as fast as the ``tokenizers`` library
    and equal in result. Any other definition is run by ``tokenizers`` itself, as are added
    tokens that do more than match their string, or of which one begins with another.
    """
    with open(path, encoding="utf-8") as file:
        definition = json.load(file)
    model, added = definition["model"], {t["content"]: t["id"] for t in definition["added_tokens"]}
    literal = not any(t.get(rule) for t in definition["added_tokens"] for rule in ("single_word", "lstrip", "rstrip"))
    literal = literal and not any(a != b and a.startswith(b) for a in added for b in added)
    merges = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", [])]
    ranked = all(model["vocab"].get(a + b) == 256 + i for i, (a, b) in enumerate(merges))
    step = definition.get("pre_tokenizer") or {}
    if ranked and merges and literal and step.get("type") == "ByteLevel" and not step.get("add_prefix_space") \
            and definition.get("normalizer") is None:
        import tiktoken

        byte_of = _printable_bytes()
        ranks = {bytes(byte_of[c] for c in token): i
                 for token, i in model["vocab"].items() if token not in added}
        encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN,
                                     mergeable_ranks=ranks, special_tokens=added)
        return partial(encoding.encode, allowed_special="all")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
