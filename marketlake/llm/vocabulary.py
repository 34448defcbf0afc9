"""Byte-level BPE tokenizers in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

from array import array

from tokenizers import Tokenizer, models, pre_tokenizers

from marketlake.llm.pretokens import Pretokenizer


class Vocabulary:
    """Encodes individual pre-tokens with the ``tokenizers`` BPE model.

    As in the library, an added token such as ``<|endoftext|>`` is encoded as a single token
    wherever it appears in a text. Unsupported tokenizer types raise ``ValueError``.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        if not _is_plain_byte_level(tokenizer):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer with the usual split"
            )
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._added = {
            token.content.encode(): token_id for token_id, token in added_tokens.items()
        }
        self._model = tokenizer.model
        self._alphabet = _byte_alphabet()
        self.splitter = Pretokenizer(list(self._added))

    def count(self, pretoken: bytes) -> int:
        return 1 if pretoken in self._added else len(self._tokens(pretoken))

    def encode(self, pretoken: bytes) -> bytes:
        """Return the token IDs packed as 4-byte integers."""
        if pretoken in self._added:
            return array("i", [self._added[pretoken]]).tobytes()
        return array("i", [token.id for token in self._tokens(pretoken)]).tobytes()

    def _tokens(self, pretoken: bytes) -> list:
        return self._model.tokenize(
            pretoken.decode("latin-1").translate(self._alphabet)
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pretokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(tokenizer.model, models.BPE)
        and not tokenizer.model.dropout
        and isinstance(pretokenizer, pre_tokenizers.ByteLevel)
        and pretokenizer.use_regex
        and not pretokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


def _byte_alphabet() -> str:
    """Build the byte-to-Unicode table: visible bytes map to themselves, others to U+0100 onward."""
    substitutes = map(chr, range(0x100, 0x200))
    characters = map(chr, range(0x100))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in characters
    )
