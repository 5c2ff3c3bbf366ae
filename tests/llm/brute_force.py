"""Brute-force reference implementations in plain Python, used to verify the operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

BASE_SECRETS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def shingles(tokens, width=5):
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def text_counts(text):
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def remove_repeated_lines(texts, min_allowed_edits, min_length, edit_percent=5):
    def is_near_duplicate(line, other):
        max_edits = max(
            min_allowed_edits, max(len(line), len(other)) * edit_percent // 100
        )
        comparable = (
            min(len(line), len(other)) >= min_length
            and abs(len(line) - len(other)) <= max_edits
        )
        return line == other or comparable and edit_distance(line, other) <= max_edits

    seen_lines, results = {}, []
    for text in texts:
        output_lines = []
        for line in text.split("\n"):
            if not words(line) or not (
                line in seen_lines
                or any(is_near_duplicate(line, other) for other in seen_lines)
            ):
                output_lines.append(line)
            if words(line):
                seen_lines[line] = True
        results.append("\n".join(output_lines))
    return results


def build_shingle_sets(texts, width=5):
    return {
        key: shingles(words((text or "").encode().lower().decode()), width)
        for key, text in texts.items()
    }


def find_jaccard_pairs(shingle_sets, min_percent=75):
    inverted_index = defaultdict(list)
    for key in sorted(shingle_sets):
        for shingle in shingle_sets[key]:
            inverted_index[shingle].append(key)
    overlap_counts = Counter(
        pair for keys in inverted_index.values() for pair in combinations(keys, 2)
    )
    union_sizes = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - count
        for (a, b), count in overlap_counts.items()
    }
    return {
        pair: count / union_sizes[pair]
        for pair, count in overlap_counts.items()
        if 100 * count >= min_percent * union_sizes[pair]
    }


def connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def find_base_secrets(text):
    """Return the spans of detected secrets as (kind, start, end), ordered by start and then by pattern order."""
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            BASE_SECRETS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]
