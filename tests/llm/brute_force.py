"""Brute-force reference implementations in plain Python that share no code with the library."""

import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
END_SENTINEL = object()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def unigram_scores(training_texts, texts):
    """Map each id to its token count, known token count and add-0.5 smoothed log10 probability."""
    counts = Counter(
        token for text in training_texts for token in [*words(text), END_SENTINEL]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    scores = {}
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in [*words(text), END_SENTINEL]]
        score = sum(math.log10((count + 0.5) / total) for count in token_counts)
        scores[doc_id] = (
            len(token_counts),
            sum(count > 0 for count in token_counts),
            score,
        )
    return scores


def repeated_spans(texts, min_length):
    """Map each id to its removed duplicate spans and its remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        spans = [match.span() for match in re.finditer(b"\1+", bytes(removal_mask))]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


def jaccard_classes(texts, shingle_size, threshold):
    """Compare all pairs and map each id to its shingle count, smallest connected id and degree."""
    shingles = {}
    for doc_id, text in texts.items():
        tokens = words(text)
        starts = range(max(1, len(tokens) - shingle_size + 1)) if tokens else ()
        shingles[doc_id] = {
            tuple(tokens[start : start + shingle_size]) for start in starts
        }
    min_similarity = Fraction(str(threshold))
    adjacency = defaultdict(set)
    for a, b in combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and Fraction(overlap, len(shingles[a]) + len(shingles[b]) - overlap)
            >= min_similarity
        ):
            adjacency[a].add(b)
            adjacency[b].add(a)
    roots = components(shingles, adjacency)
    return {
        doc_id: (len(shingles[doc_id]), roots[doc_id], len(adjacency[doc_id]))
        for doc_id in shingles
    }


def components(nodes, adjacency):
    """Map each node to the smallest node in its connected component."""
    roots = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += adjacency[node]
    return roots


def top_k_inner_products(vectors, query_ids, k):
    """Return (query id, rank, vector id, inner product) rows for each query's top k matches."""
    rows = []
    for query_id in sorted(query_ids):
        candidate_ids = (vector_id for vector_id in vectors if vector_id != query_id)
        scored = sorted(
            (-sum(map(int.__mul__, vectors[query_id], vectors[i])), i)
            for i in candidate_ids
        )
        rows += [
            (query_id, rank, vector_id, -score)
            for rank, (score, vector_id) in enumerate(scored[:k], 1)
        ]
    return rows


def group_and_sort(rows, key, order_by):
    """Group the rows by `key` and sort each group by `order_by`."""
    sorted_rows = sorted(rows, key=lambda row: (row[key], row[order_by]))
    return {
        value: list(group)
        for value, group in groupby(sorted_rows, key=lambda row: row[key])
    }
