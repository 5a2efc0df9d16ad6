"""Load a byte-level BPE vocabulary from the JSON format of the ``tokenizers`` library."""

import json
from collections.abc import Iterator

import regex
from tokenizers import Tokenizer

# Supported pre-tokenization patterns: one attaches whitespace to the next word, the other drops it.
KEEP_WHITESPACE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
DROP_WHITESPACE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Prefix that distinguishes special tokens from words. This byte never occurs in valid UTF-8.
SPECIAL = b"\xff"

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(_NON_PRINTABLE_BYTES, 0x100)
)
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_DROP_WHITESPACE_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": DROP_WHITESPACE_PATTERN},
    "behavior": "Removed",
    "invert": True,
}


def spelled_bytes(spelling: str) -> bytes:
    return spelling.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


class Vocabulary:
    """Lookup tables and pre-tokenization rules from a tokenizer file. Unsupported configurations raise ValueError.

    Two modes are supported: preserve whitespace and case, or normalize the text (NFC, lowercase) and drop
    whitespace. An end-of-word suffix is optional. Special tokens are matched in the raw text. Truncation, padding
    and post-processors are not applied.
    """

    def __init__(self, description: str):
        config = json.loads(description)
        model = config["model"]
        self._folds = config["normalizer"] is not None
        _validate_tokenizer_config(config)
        vocab = model["vocab"]
        codepoints = sorted(_CODEPOINT_TO_BYTE, key=_CODEPOINT_TO_BYTE.get)
        suffixes = (
            ["", model["end_of_word_suffix"]] if model["end_of_word_suffix"] else [""]
        )
        self.symbols = [
            vocab[chr(codepoint) + suffix]
            for suffix in suffixes
            for codepoint in codepoints
        ]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges = {
            (vocab[left], vocab[right]): vocab[left + right] for left, right in pairs
        }
        if (token_ids := [max(self.symbols), *self.merges.values()]) != sorted(
            set(token_ids)
        ):
            raise ValueError(
                "the ids of the tokenizer do not follow the order of its merges"
            )
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.specials = {
            SPECIAL + content.encode(): token_id
            for content, token_id in added_tokens.items()
        }

        # Without a decoder, decoding joins the tokens' vocabulary strings with spaces.
        self.joint, to_bytes = (
            (b"", spelled_bytes) if config["decoder"] else (b" ", str.encode)
        )
        self.pieces = {token_id: to_bytes(token) for token, token_id in vocab.items()}
        self.pieces |= {
            token_id: content.encode() for content, token_id in added_tokens.items()
        }

        special_pattern = (
            "|".join(map(regex.escape, sorted(added_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._around_specials = regex.compile(f"({special_pattern})").split
        self._is_unusual = regex.compile(rf"[^\t-\r -ȿ]|{special_pattern}").search
        self._find_words = regex.compile(
            DROP_WHITESPACE_PATTERN if self._folds else KEEP_WHITESPACE_PATTERN
        ).findall
        rules_config = config | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        self._rules = Tokenizer.from_str(json.dumps(rules_config))

    def words(self, text: str) -> list[bytes]:
        """Pre-tokenize text into words and special tokens."""
        if self._is_unusual(text):
            return list(self._unusual_words(text))
        return [
            word.encode()
            for word in self._find_words(text.lower() if self._folds else text)
        ]

    def _unusual_words(self, text: str) -> Iterator[bytes]:
        """Pre-tokenize with ``tokenizers``, since non-Latin letter classes and casing vary by Unicode version."""
        for i, segment in enumerate(self._around_specials(text)):
            if i % 2:
                yield SPECIAL + segment.encode()
            else:
                normalized = (
                    self._rules.normalizer.normalize_str(segment)
                    if self._folds
                    else segment
                )
                yield from (
                    spelled_bytes(word)
                    for word, _ in self._rules.pre_tokenizer.pre_tokenize_str(
                        normalized
                    )
                )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    normalizers = config["normalizer"] and config["normalizer"].get(
        "normalizers", [config["normalizer"]]
    )
    word_rules = normalizers, splits, byte_level.get("use_regex", True)
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    checks = {
        "model": model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "alphabet": byte_level.get("type") == "ByteLevel"
        and not byte_level["add_prefix_space"],
        "word rules": word_rules
        in [
            (None, [], True),
            (_LOWERCASE_NORMALIZERS, [_DROP_WHITESPACE_PRE_TOKENIZER], False),
        ],
        "special tokens": not any(
            token[flag] for token in config["added_tokens"] for flag in flags
        ),
        "decoder": config["decoder"] is None
        or config["decoder"]["type"] == "ByteLevel",
    }
    if unsupported := [
        name for name, is_supported in checks.items() if not is_supported
    ]:
        raise ValueError(f"unsupported in this tokenizer: {', '.join(unsupported)}")
