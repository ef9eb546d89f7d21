"""Brute-force reference implementations that share no code with the operators under test."""

from __future__ import annotations

import re
from collections import Counter

import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
LATEST = float("inf")


def quality_measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def simhash(text: str | None) -> int:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def connected_components(
    ids: list[int | None], fingerprints: list[int], max_distance: int = 3
) -> list[int | None]:
    component_ids = {}
    for seed in range(len(ids)):
        if seed not in component_ids:
            component = [seed]
            for node in component:
                distances = enumerate(
                    (other ^ fingerprints[node]).bit_count() for other in fingerprints
                )
                component += {
                    n for n, distance in distances if distance <= max_distance
                }.difference(component)
            min_id = min(
                (ids[node] for node in component if ids[node] is not None), default=None
            )
            component_ids |= dict.fromkeys(component, min_id)
    return [component_ids[node] for node in range(len(ids))]


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if left == right or max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    first_mismatch = next(
        (n for n, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    return first_mismatch is None or any(
        is_within_edit_distance(
            left[first_mismatch + i :], right[first_mismatch + j :], max_edits - 1
        )
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def without_repeated_lines(
    texts: list[str], char_edits: int = 1, min_chars: int = 16, word_edits: int = 0
) -> list[str]:
    seen_by_length: dict[int, set[str]] = {}
    seen_word_sequences: set[tuple[str, ...]] = set()
    results = []
    for text in texts:
        output_lines = []
        for line in text.split("\n"):
            lengths = range(
                max(min_chars, len(line) - char_edits), len(line) + char_edits + 1
            )
            candidates = (other for n in lengths for other in seen_by_length.get(n, ()))
            is_near_dup = len(line) >= min_chars and any(
                is_within_edit_distance(line, c, char_edits) for c in candidates
            )
            words = tuple(WORD_PATTERN.findall(line))
            if word_edits and len(line) >= min_chars and len(words) > 2 * word_edits:
                is_near_dup = is_near_dup or any(
                    is_within_edit_distance(words, other, word_edits)
                    for other in seen_word_sequences
                )
                seen_word_sequences.add(words)
            if not WORD_PATTERN.search(line):
                output_lines.append(line)
                continue
            if not is_near_dup and line not in seen_by_length.get(len(line), ()):
                output_lines.append(line)
            seen_by_length.setdefault(len(line), set()).add(line)
        results.append("\n".join(output_lines))
    return results


def deduplicate_passages(rows: list[tuple], window_size: int = 50) -> list[tuple]:
    """Return (doc_id, number of removed spans, remaining bytes) for each row."""
    ranked_texts = [
        (LATEST if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(ranked_texts, reverse=True):
        min_rank_by_window.update(
            (data[i : i + window_size], rank)
            for i in range(len(data) - window_size + 1)
        )
    results = []
    for (doc_id, _), (rank, data) in zip(rows, ranked_texts):
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if min_rank_by_window[data[i : i + window_size]] < rank:
                duplicate_mask[i : i + window_size] = b"\1" * window_size
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (doc_id, len(re.findall(b"\1+", duplicate_mask)), remaining_bytes)
        )
    return results


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def passes_luhn(match):
        weighted = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(match)))
        )
        return sum(n - 9 * (n > 9) for n in weighted) % 10 == 0

    return _find_spans(
        text,
        email=(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ip=(r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m[0].split("."))) <= 255),
        card=(
            r"[0-9]([ -]?[0-9])+",
            lambda m: 14 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
        ),
        phone=(
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 10 <= len(extract_digits(m)) <= 15,
        ),
    )


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    keywords = "password|passwd|secret|token|api_?key"
    return _find_spans(
        text,
        assign=(
            f"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            lambda m: m[2][5:],
        ),
        access=("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        hex=("[0-9a-f]+", lambda m: len(m[0]) >= 24),
    )


def format_spans(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _find_spans(text: str | None, **rules) -> list[tuple[str, int, int]]:
    spans = (
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    )
    return sorted(spans, key=lambda span: span[1])
