"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import os
import re
from collections import Counter
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer


def get_shingles(text: str, shingle_size: int = 5) -> set[tuple]:
    words = text.encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def links(
    docs: dict[int, str], shingle_size: int = 5, min_jaccard_pct: int = 80
) -> dict[tuple, float]:
    shingles_by_doc = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in docs.items()
    }
    similarities = {}
    for (left_id, a), (right_id, b) in combinations(shingles_by_doc.items(), 2):
        if a and 100 * min(len(a), len(b)) >= min_jaccard_pct * max(len(a), len(b)):
            overlap = len(a & b)
            if 100 * overlap >= min_jaccard_pct * (len(a) + len(b) - overlap):
                similarities[left_id, right_id] = overlap / (len(a) + len(b) - overlap)
    return similarities


def components(
    docs: dict[int, str], shingle_size: int = 5, min_jaccard_pct: int = 80
) -> list[tuple]:
    parent = {doc_id: doc_id for doc_id in docs}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for pair in links(docs, shingle_size, min_jaccard_pct):
        min_root, max_root = sorted(map(find_root, pair))
        parent[max_root] = min_root
    return [
        (doc_id, len(get_shingles(text, shingle_size)), find_root(doc_id))
        for doc_id, text in docs.items()
    ]


def remove_repeated_spans(docs: dict[int, str], window: int = 100) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(docs.items()):
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        rows.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(byte for byte, masked in zip(data, duplicate_mask) if not masked),
            )
        )
    return rows


def compute_contamination(
    docs: dict[int, str], benchmark_items: list[tuple], window: int = 13
) -> list[tuple]:
    def split_words(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index = {}
    for item_id, text in benchmark_items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(words[start : start + window], set()).add(item_id)
    rows, lengths = [], set(map(len, ngram_index))
    for doc_id, text in docs.items():
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            words
        )
        rows.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(map(str, matched_ids)),
                contaminated,
            )
        )
    return rows


def find_base_spans(text: str) -> list[tuple]:
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_card_number(match):
        luhn_terms = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
        )
        return (
            12 <= len(extract_digits(match)) <= 19
            and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
        )

    pii_rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in pii_rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_text_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_documents(docs: dict[int, str]) -> dict[int, list[int]]:
    encodings = tokenizer().encode_batch(list(docs.values()), add_special_tokens=False)
    return {doc_id: [*encoding.ids, 0] for doc_id, encoding in zip(docs, encodings)}
