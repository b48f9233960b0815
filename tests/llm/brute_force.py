"""Brute-force reference implementations of the corpus operators, working on plain lists of texts."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(tokens, length):
    return [
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    ]


def windows(tokens, length):
    return set(ngrams(tokens, min(length, len(tokens)))) if tokens else set()


def without_boilerplate(texts, sites, min_sites):
    sites_by_line = defaultdict(set)
    for text, site in zip(texts, sites):
        for line in (text or "").encode().split(b"\n"):
            if line.strip():
                sites_by_line[line.strip()].add(site)
    return [
        text
        and "\n".join(
            line
            for line in text.split("\n")
            if len(sites_by_line[line.encode().strip()]) < min_sites
        )
        for text in texts
    ]


def unigram_scores(training_texts, texts):
    """Return each text's token count, in-vocabulary token count and add-one smoothed log10 probability."""

    def tokenize(text):
        return [*words(lower_ascii(text)), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    freqs_by_doc = [[counts[token] for token in tokenize(text)] for text in texts]
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 1) / total) for count in freqs),
        )
        for freqs in freqs_by_doc
    ]


def measure_contamination(texts, benchmark_items, window=10):
    """Return each text's word count, matched word count and sorted IDs of matching benchmark items."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    ids_by_pattern = defaultdict(set)
    for item_id, text in benchmark_items:
        for pattern in windows(tokenize(text), window):
            ids_by_pattern[pattern].add("" if item_id is None else str(item_id))
    lengths = set(map(len, ids_by_pattern))
    results = []
    for tokens in map(tokenize, texts):
        matches = [
            (start, gram)
            for n in lengths
            for start, gram in enumerate(ngrams(tokens, n))
            if gram in ids_by_pattern
        ]
        matched_positions = {
            start + offset for start, gram in matches for offset in range(len(gram))
        }
        results.append(
            (
                len(tokens),
                len(matched_positions),
                sorted({item for _, gram in matches for item in ids_by_pattern[gram]}),
            )
        )
    return results


def jaccard_links(texts, width=5, threshold_pct=75):
    """Return the shingle sets and the Jaccard similarity of each index pair that meets the threshold."""
    shingle_sets = [windows(words(lower_ascii(text)), width) for text in texts]
    shingle_ids = {gram: index for index, gram in enumerate(set().union(*shingle_sets))}
    shingle_sets = [
        {shingle_ids[gram] for gram in shingles} for shingles in shingle_sets
    ]
    edges = {}
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and right
            and 100 * min(len(left), len(right))
            >= threshold_pct * max(len(left), len(right))
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                edges[i, j] = overlap / (len(left) + len(right) - overlap)
    return shingle_sets, edges


def jaccard_groups(texts, width=5, threshold_pct=75):
    """Return each text's shingle count, connected component ID (the smallest member index) and degree."""
    shingle_sets, edges = jaccard_links(texts, width, threshold_pct)
    component_ids = list(range(len(texts)))
    while any(component_ids[i] != component_ids[j] for i, j in edges):
        for i, j in edges:
            component_ids[i] = component_ids[j] = min(
                component_ids[i], component_ids[j]
            )
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (len(shingles), component_ids[index], degrees[index])
        for index, shingles in enumerate(shingle_sets)
    ]


def without_repeats(texts, window):
    """Remove repeated substrings; return each text's byte, removed byte and removed span counts and remaining bytes."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(raw[start : start + window])
        for raw in encoded_texts
        for start in range(len(raw) - window + 1)
    )
    results = []
    for raw in encoded_texts:
        removal_mask = bytearray(len(raw))
        for start in range(len(raw) - window + 1):
            if counts[hash(raw[start : start + window])] > 1:
                removal_mask[start : start + window] = b"x" * window
        remaining = bytes(
            byte for byte, is_removed in zip(raw, removal_mask) if not is_removed
        )
        results.append(
            (
                len(raw),
                len(raw) - len(remaining),
                len(re.findall(b"x+", removal_mask)),
                remaining,
            )
        )
    return results


def quality_signals(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(ngrams(tokens, 8))
    repeated_positions = {
        start + offset
        for start, gram in enumerate(ngrams(tokens, 8))
        if counts[gram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
