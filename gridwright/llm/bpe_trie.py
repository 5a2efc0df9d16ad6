"""Batch byte-pair encoding of words using a byte-level trie.

Every prefix of an encoding is the encoding of the bytes that it covers (Berglund and van der Merwe, 2023). A
prefix's encoding is therefore determined by its last token: the unique token that ends at that position and is
compatible with the last token of the preceding bytes. A depth-first traversal tracks these last tokens along the
current path, so each prefix is encoded once, however many words share it.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

# A symbol is a byte value. This offset is added to a word's last byte if the vocabulary has an end-of-word marker.
WORD_END = 256

_WORD = -1
_MAX_CACHE_ENTRIES = 1 << 19


class TrieEncoder:
    """BPE encoder. ``symbol_tokens`` maps symbols to token ids; ``merges`` maps token pairs to ids in merge order."""

    def __init__(
        self, symbol_tokens: Sequence[int], merges: Mapping[tuple[int, int], int]
    ):
        self._end = WORD_END if len(symbol_tokens) > WORD_END else 0
        self._merges = merges
        self._parts = {token: pair for pair, token in merges.items()}
        token_texts = {token: chr(symbol) for symbol, token in enumerate(symbol_tokens)}
        for (left, right), token in merges.items():
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right, token)
            ):
                token_texts[token] = token_texts[left] + token_texts[right]
        self._tokens = {text: token for token, text in token_texts.items()}
        self._beginnings = {
            text[:stop] for text in self._tokens for stop in range(1, len(text) + 1)
        }
        self._steps, self._pairs = {}, {}

    def encode(self, words: Sequence[bytes]) -> Iterator[tuple[int, list[int]]]:
        """Yield (index, tokens) for each word in traversal order. Words must be distinct and non-empty."""
        last_token = [0] * (max(map(len, words), default=0) + 1)
        token_start = last_token.copy()
        step_cache, pair_cache = self._steps, self._pairs
        stack = [(0, "", symbol, node) for symbol, node in self._trie(words).items()]
        while stack:
            depth, suffix, symbol, node = stack.pop()
            if symbol == _WORD:
                tokens = []
                while depth:
                    tokens.append(last_token[depth])
                    depth = token_start[depth]
                yield node, tokens[::-1]
                continue
            depth += 1
            suffix += chr(symbol)
            suffix, candidates = step_cache.get(suffix) or self._step(suffix)
            for length, token in candidates:
                start = depth - length
                if not start:
                    break
                is_compatible = pair_cache.get(last_token[start] << 32 | token)
                if is_compatible or (
                    is_compatible is None and self._may_follow(last_token[start], token)
                ):
                    break
            last_token[depth], token_start[depth] = token, start
            for symbol in node:
                stack.append((depth, suffix, symbol, node[symbol]))

    def _trie(self, words: Sequence[bytes]) -> dict:
        root = {}
        for index, word in enumerate(words):
            node = root
            for byte in word[:-1]:
                node = node.get(byte) or node.setdefault(byte, {})
            node.setdefault(word[-1] + self._end, {})[_WORD] = index
        return root

    def _step(self, path: str) -> tuple[str, tuple[tuple[int, int], ...]]:
        """Return the longest suffix of ``path`` that is a token prefix, and the tokens matching a suffix, longest first."""
        suffixes = [path[start:] for start in range(len(path))]
        longest = next(suffix for suffix in suffixes if suffix in self._beginnings)
        if longest != path:
            return _cache_put(
                self._steps, path, self._steps.get(longest) or self._step(longest)
            )
        candidates = tuple(
            (len(suffix), self._tokens[suffix])
            for suffix in suffixes
            if suffix in self._tokens
        )
        return _cache_put(self._steps, path, (path, candidates))

    def _may_follow(self, left: int, right: int) -> bool:
        return _cache_put(
            self._pairs, left << 32 | right, self._stay_apart(left, right, math.inf)
        )

    def _stay_apart(self, left: int, right: int, rank_limit: float) -> bool:
        """Check that no merge ranked below ``rank_limit`` crosses the token boundary, by undoing merges latest first."""
        while self._merges.get((left, right), math.inf) >= rank_limit:
            if max(left, right) not in self._parts:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # Equal-rank merges apply left to right, so one across the boundary takes priority over one to its right.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False


def _cache_put(cache: dict, key, value):
    if len(cache) >= _MAX_CACHE_ENTRIES:
        cache.clear()
    cache[key] = value
    return value
