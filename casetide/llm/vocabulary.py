"""Loading and pre-tokenization for byte-level BPE vocabularies in the ``tokenizer.json`` format."""

import json
import os
import unicodedata
from collections.abc import Callable
from functools import partial
from itertools import count

import regex

# The default word pattern of the ByteLevel pre-tokenizer.
BYTE_LEVEL_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Per-worker cache limits: the maximum number of words and the maximum word length in characters.
CACHED_WORDS = 600_000
CACHED_WORD_CHARS = 32


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """The tokens, merge ranks and preprocessing steps loaded from a tokenizer file.

    Unsupported settings that would affect tokenization raise ``ValueError``. Letters are classified
    by the ``regex`` package, so characters from the latest Unicode versions may be split
    differently than in a library with older Unicode tables.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        added_tokens = config["added_tokens"]
        _require_supported(model["type"] == "BPE", f"a {model['type']} model")
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
            _require_supported(not model.get(option), option)
        for option in ("single_word", "lstrip", "rstrip", "normalized"):
            _require_supported(
                not any(token[option] for token in added_tokens),
                f"an added token with {option}",
            )
        decoder = config["decoder"] and config["decoder"]["type"]
        _require_supported(decoder in (None, "ByteLevel"), f"a {decoder} decoder")

        self.ids: dict[str, int] = model["vocab"]
        self.added_ids: dict[str, int] = {
            token["content"]: token["id"] for token in added_tokens
        }
        self.ranks: dict[tuple[str, str], int] = {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(model["merges"])
        }
        self.separator = b"" if decoder else b" "
        self._word_end = model.get("end_of_word_suffix") or ""
        self._normalizers = list(
            map(_build_normalizer, _flatten_steps(config["normalizer"], "normalizers"))
        )
        self._word = regex.compile(_get_word_pattern(config["pre_tokenizer"]))
        self._added = regex.compile(r"(\L<added>)", added=self.added_ids)
        self._alphabet = _build_byte_alphabet()

    def words(self, text: str) -> list[str]:
        """Split a text into normalized words, treating each added token as a separate word."""
        if not any(token in text for token in self.added_ids):
            return self._plain_words(text)
        return [
            word
            for i, part in enumerate(self._added.split(text))
            for word in ([part] if i % 2 else self._plain_words(part))
        ]

    def _plain_words(self, text: str) -> list[str]:
        for normalize in self._normalizers:
            text = normalize(text)
        return self._word.findall(text, concurrent=False)

    def symbols(self, word: str) -> list[str]:
        """Return the initial BPE symbols: one per byte, with the end-of-word suffix on the last."""
        symbols = [self._alphabet[byte] for byte in word.encode()]
        symbols[-1] += self._word_end
        return symbols

    def pieces(self) -> list[bytes | None]:
        """Return the decoded bytes for each token id, or the raw token if there is no decoder."""
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(self._alphabet)}
        id_to_piece = {
            token_id: (
                token.encode()
                if self.separator
                else bytes(map(symbol_to_byte.get, token))
            )
            for token, token_id in self.ids.items()
            if token not in self.added_ids
        } | {token_id: token.encode() for token, token_id in self.added_ids.items()}
        return [id_to_piece.get(token_id) for token_id in range(max(id_to_piece) + 1)]


class WordCache(dict):
    """A per-word cache that computes values on a miss and evicts all entries when full."""

    def __init__(self, compute: Callable[[str], object]):
        super().__init__()
        self._compute = compute

    def __missing__(self, word: str):
        value = self._compute(word)
        if len(word) <= CACHED_WORD_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = value
        return value


def _build_byte_alphabet() -> list[str]:
    """Map visible Latin-1 bytes to themselves and all other bytes to code points from U+0100."""
    unused_code_points = count(256)
    return [
        (
            symbol
            if symbol.isprintable() and symbol != " "
            else chr(next(unused_code_points))
        )
        for symbol in map(chr, range(256))
    ]


def _flatten_steps(step: dict | None, sequence_key: str) -> list[dict]:
    if step is None:
        return []
    return step[sequence_key] if step["type"] == "Sequence" else [step]


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # Lowercasing is per character, so a capital sigma never becomes a final sigma.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            compiled_pattern = regex.compile(pattern)
            replacement = content.replace("\\", "\\\\")
            return lambda text: compiled_pattern.sub(
                replacement, text, concurrent=False
            )
    raise ValueError(f"a {step['type']} normalizer is not supported")


def _get_word_pattern(pre_tokenizer: dict | None) -> str:
    match _flatten_steps(pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_WORDS
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"the pre-tokenizer {pre_tokenizer} is not supported")


def _require_supported(is_supported: bool, feature: str) -> None:
    if not is_supported:
        raise ValueError(f"{feature} is not supported")
