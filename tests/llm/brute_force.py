"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from itertools import combinations, groupby


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(nodes, edges):
    label = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if label[a] != label[b]]:
        for a, b in unmerged_edges:
            label[a] = label[b] = min(label[a], label[b])
    return label


def shingle_set(text, width=5):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def near_duplicate_groups(docs):
    shingled = [(doc_id, shingle_set(text)) for doc_id, text in docs]
    valid = [
        (doc_id, shingles)
        for doc_id, shingles in shingled
        if shingles and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(valid, 2)
        if 4 * len(x & y) >= 3 * len(x | y)
    ]
    group = find_connected_components(dict(shingled), edges)
    return [
        (doc_id, len(x), group[doc_id], group[doc_id] == doc_id)
        for doc_id, x in shingled
    ]


def similar_vector_groups(rows, threshold=0.98):
    def is_valid(vec_id, vector, label):
        is_finite = vector and all(x is not None and math.isfinite(x) for x in vector)
        return None not in (vec_id, label) and is_finite and any(vector)

    def cosine_similarity(x, y):
        return math.sumprod(x, y) / math.sqrt(math.sumprod(x, x) * math.sumprod(y, y))

    valid = [(index, *row) for index, row in enumerate(rows) if is_valid(*row)]
    degree, edges = Counter(), []
    for (i, a, x, label), (j, b, y, other_label) in combinations(valid, 2):
        if (
            label == other_label
            and len(x) == len(y)
            and cosine_similarity(x, y) >= threshold
        ):
            degree.update((i, j))
            edges.append((a, b))
    group = find_connected_components([row[0] for row in rows], edges)
    return [
        (a, degree[index], group[a], group[a] == a)
        for index, (a, _, _) in enumerate(rows)
    ]


def without_repeated_passages(docs, width):
    """Yield ``doc_id``, total and removed word counts, and the remaining words joined by spaces."""
    tokenized = [(doc_id, split_words(text)) for doc_id, text in docs]

    def get_ngrams(doc_id, words):
        positions = range(len(words) - width + 1) if doc_id is not None else ()
        return [(pos, tuple(words[pos : pos + width])) for pos in positions]

    min_doc_id = {}
    for doc_id, words in tokenized:
        for _, ngram in get_ngrams(doc_id, words):
            min_doc_id[ngram] = min(min_doc_id.get(ngram, doc_id), doc_id)
    for doc_id, words in tokenized:
        dup_starts = [
            pos
            for pos, ngram in get_ngrams(doc_id, words)
            if min_doc_id[ngram] < doc_id
        ]
        removed = {pos + offset for pos in dup_starts for offset in range(width)}
        deduped = " ".join(word for pos, word in enumerate(words) if pos not in removed)
        yield doc_id, len(words), len(removed), deduped


def without_repeated_bytes(docs, width):
    """Yield ``doc_id``, the remaining bytes, total and removed byte counts, and removed spans."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        data[i : i + width] for _, data in encoded for i in range(len(data) - width + 1)
    )
    for doc_id, data in encoded:
        dup_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if counts[data[start : start + width]] > 1:
                dup_mask[start : start + width] = b"\1" * width
        runs = [
            list(run)
            for is_dup, run in groupby(range(len(data)), dup_mask.__getitem__)
            if is_dup
        ]
        deduped = bytes(byte for byte, is_dup in zip(data, dup_mask) if not is_dup)
        yield doc_id, deduped, len(data), sum(dup_mask), tuple(
            (run[0], run[-1] + 1) for run in runs
        )


def find_valid_pii(text):
    def get_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        luhn_sum = sum(
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(get_digits(value)[::-1])
        )
        return 13 <= len(get_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(get_digits(value)) <= 15,
        ),
    }
    return {
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    }


def maximal_conversations(conversations):
    """Return ids from ``{id: turns}``, excluding strict prefixes and duplicates of a smaller id."""
    return {
        conv_id
        for conv_id, turns in conversations.items()
        if not any(
            other[: len(turns)] == turns
            and (len(other) > len(turns) or other_id < conv_id)
            for other_id, other in conversations.items()
        )
    }


def best_fit_decreasing(lengths, capacity):
    """Return the number of bins used by best-fit decreasing bin packing."""
    free_spaces = []
    for length in sorted(lengths, reverse=True):
        space = min(
            (space for space in free_spaces if space >= length), default=capacity
        )
        if space < capacity:
            free_spaces.remove(space)
        free_spaces.append(space - length)
    return len(free_spaces)
