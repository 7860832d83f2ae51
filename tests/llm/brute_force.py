"""Brute-force reference implementations of the corpus operators, on lists of ``(id, value)``."""

from __future__ import annotations

import math
import re
import struct
import zlib
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import accumulate

import numpy as np
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import get_valid_vectors
from treeframe.llm import toxicity
from treeframe.llm.arrays import MIX_FIRST, MIX_SECOND
from treeframe.llm.queries import SECOND_TOKENIZER, TOKENIZER
from treeframe.llm.tokenizer import token_bytes, tokenizer_path


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))


def components(n_nodes, edges):
    """Return the connected component of each node, as a set of nodes."""
    node_components = [{node} for node in range(n_nodes)]
    for left, right in edges:
        if node_components[left] is not node_components[right]:
            merged = node_components[left] | node_components[right]
            for node in merged:
                node_components[node] = merged
    return node_components


def simhash(text, shingle_words=3):
    tokens = lower_words(text)
    shingles = [
        tokens[i : i + shingle_words]
        for i in range(max(len(tokens) - shingle_words + 1, bool(tokens)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in columns),
        2,
    )


def hamming_pairs(values, max_distance):
    return [
        (i, j)
        for i, left in enumerate(values)
        for j, right in enumerate(values[:i])
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def simhash_groups(rows, shingle_words=3, max_distance=3):
    """Return ``(doc_id, fingerprint, component_id)`` for each row."""
    fingerprints = [simhash(text, shingle_words) for _, text in rows]
    groups = components(len(rows), hamming_pairs(fingerprints, max_distance))
    member_ids = [
        {rows[member][0] for member in members} - {None} for members in groups
    ]
    return [
        (row[0], fp, min(ids, default=None))
        for row, fp, ids in zip(rows, fingerprints, member_ids)
    ]


def embedding_groups(rows, min_cosine=0.9):
    """Return ``(vec_id, n_links, component_id, kept)`` for each vector."""
    ids, vectors = get_valid_vectors(rows)
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= min_cosine) & ~np.eye(
        len(ids), dtype=bool
    )
    groups = components(len(ids), np.argwhere(adjacency))
    results = {vec_id: (0, vec_id) for vec_id, _ in rows if vec_id is not None}
    results |= {
        vec_id: (int(adjacency[i].sum()), ids[min(groups[i])])
        for i, vec_id in enumerate(ids)
    }
    return sorted(
        (vec_id, n_links, min_id, vec_id == min_id)
        for vec_id, (n_links, min_id) in results.items()
    )


def find_nearest_neighbours(rows, is_query, k):
    """Return the top ``k`` ``(query_id, rank, vec_id, score)`` for each valid query vector.

    ``is_query`` selects the query vectors by id.
    """
    ids, vectors = get_valid_vectors(rows)
    results = []
    for query_id, query in zip(ids, vectors):
        if is_query(query_id):
            scores = np.cumsum(vectors * query, axis=1)[:, -1].tolist()
            top_k = sorted(
                (-score, vec_id)
                for vec_id, score in zip(ids, scores)
                if vec_id != query_id
            )[:k]
            results += [
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(top_k, 1)
            ]
    return results


def deduplicate_substrings(rows, window_words=13):
    """Return ``(doc_id, n_words, n_removed, space-joined remaining words)`` for each row."""
    tokenized = [(doc_id, words(text)) for doc_id, text in rows]
    windows = [
        list(zip(*(tokens[i:] for i in range(window_words)))) for _, tokens in tokenized
    ]
    min_doc_ids = {}
    for (doc_id, _), doc_windows in zip(tokenized, windows):
        for window in doc_windows if doc_id is not None else []:
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    results = []
    for (doc_id, tokens), doc_windows in zip(tokenized, windows):
        candidates = doc_windows if doc_id is not None else []
        starts = [
            i for i, window in enumerate(candidates) if min_doc_ids[window] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window_words)}
        deduplicated_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed
        )
        results.append((doc_id, len(tokens), len(removed), deduplicated_text))
    return results


def unigram_scores(train_rows, rows):
    """Return ``(doc_id, n_tokens, n_known, train_tokens, base_score)`` for each row.

    None serves as the end-of-document token.
    """
    counts = Counter(
        token for _, text in train_rows for token in [*lower_words(text), None]
    )
    total, results = counts.total(), []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*lower_words(text), None]]
        score = math.fsum(
            math.log10((n + 1) / (total + len(counts) + 1)) for n in token_counts
        )
        results.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), total, score)
        )
    return results


def earliest_deadline_first(weights, block_counts):
    """Return the source scheduled in each slot, stopping when the selected source is exhausted.

    Ties are broken by the order of ``weights``.
    """
    shares = {
        name: Fraction(weight) / sum(weights.values())
        for name, weight in weights.items()
    }
    served, schedule = Counter(), []
    while True:
        eligible = (
            name for name in shares if served[name] // shares[name] <= len(schedule)
        )
        name = min(
            eligible, key=lambda name: math.ceil((served[name] + 1) / shares[name])
        )
        if served[name] == block_counts[name]:
            return schedule
        served[name] += 1
        schedule.append(name)


def quality_score(model, text):
    """Return the logistic score of a text's n-gram, duplicate n-gram and repeated token features."""
    tokens = re.findall(
        rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+", (text or "").encode()
    )
    hashes = [xxhash.xxh64_intdigest(token) for token in tokens]
    counts = Counter()
    for length in range(1, model.features.longest + 1):
        for start in range(len(tokens) - length + 1):
            ngram_hash = 0
            for token_hash in hashes[start : start + length]:
                ngram_hash = (ngram_hash * int(MIX_FIRST) + token_hash) % 2**64
            for shift, factor in ((30, MIX_FIRST), (27, MIX_SECOND), (31, 1)):
                ngram_hash = (ngram_hash ^ ngram_hash >> shift) * int(factor) % 2**64
            counts[max(ngram_hash >> 64 - model.features.bits, 3)] += 1
    total = counts.total()
    counts[1] = total - len(counts)
    counts[2] = sum(
        left == right for gap in (1, 2) for left, right in zip(tokens, tokens[gap:])
    )
    terms = (
        float(model.weights[i]) * math.sqrt(n / (total or 1)) for i, n in counts.items()
    )
    return 1 / (1 + math.exp(-float(model.weights[0]) - math.fsum(terms)))


def toxicity_score(model, text):
    """Return the toxicity probability as a leaky noisy-OR over the text's sentences."""
    cue_weights = dict(zip(model.cues.view(np.uint64).tolist(), model.parameters))
    safe_probs = []
    for sentence in re.split(rb"\n|[.!?][\"')\]]*\s", (text or "").encode()):
        features = set()
        for word in re.findall(rb"[0-9A-Za-z\x80-\xff]+", sentence):
            lowercased = "".join(letter.lower()[0] for letter in word.decode())
            token = lowercased.strip(toxicity.ATTACHED_PUNCTUATION)
            stem_hashes = (
                ~xxhash.xxh64_intdigest(token[:n].encode()) for n in toxicity.STEM_CHARS
            )
            features |= {
                xxhash.xxh64_intdigest(token.encode()),
                *(h % 2**64 for h in stem_hashes),
            }
        if features:
            logit = (
                math.fsum(cue_weights.get(h, 0) for h in features)
                - toxicity.EVEN_ODDS_WEIGHT
            )
            safe_probs.append(
                (1 + math.exp(-toxicity.EVEN_ODDS_WEIGHT)) / (1 + math.exp(logit))
            )
    exponent = min(1, toxicity.DOUBT_SPAN / (len(safe_probs) or 1))
    all_safe_prob = math.prod(
        prob**exponent if prob > 0.5 else prob for prob in safe_probs
    )
    return 1 - all_safe_prob / (1 + math.exp(model.parameters[-1]))


def rendezvous_shard(key, weights):
    """Return the shard assigned to ``key`` by weighted rendezvous hashing."""
    key_hash = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)
    seed = xxhash.xxh64_intdigest(struct.pack("<Q", key_hash), 42)

    def score_shard(shard):
        uniform = (
            (xxhash.xxh64_intdigest(struct.pack("<i", shard), seed) >> 12) + 0.5
        ) / 2**52
        return -math.log(uniform) / weights[shard]

    return min((shard for shard in sorted(weights) if weights[shard]), key=score_shard)


def shard_manifest(rows, weights):
    """Return ``(doc_id, size, text_crc32, shard, slot)`` for each row."""
    encoded = ((doc_id, (text or "").encode()) for doc_id, text in rows)
    records = [(doc_id, len(raw) + 16, zlib.crc32(raw)) for doc_id, raw in encoded]
    shard_counts, manifest = Counter(), []
    for record in sorted(
        records, key=lambda row: (row[0] is not None, row[0] or 0, row[2])
    ):
        shard = rendezvous_shard(record[0], weights)
        manifest.append((*record, shard, shard_counts[shard]))
        shard_counts[shard] += 1
    return manifest


@cache
def _load_reference_tokenizers():
    hf_tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer, SentencePieceProcessor(
        model_file=tokenizer_path(SECOND_TOKENIZER)
    )


def tokenize_with_both(text):
    """Return each tokenizer's ``(id, bytes)`` tokens, or two empty lists if either is lossy."""
    hf_tokenizer, sp_tokenizer = _load_reference_tokenizers()
    prefixed = " " + (text or "")
    encoded = hf_tokenizer.encode(prefixed, add_special_tokens=False)
    sequences = [list(zip(encoded.ids, map(token_bytes, encoded.tokens))), []]
    for token_id in sp_tokenizer.encode(text or ""):
        piece = sp_tokenizer.id_to_piece(token_id)
        match = re.fullmatch("<0x(..)>", piece)
        raw = bytes.fromhex(match[1]) if match else piece.replace("▁", " ").encode()
        sequences[1].append((token_id, raw))
    is_lossless = all(
        b"".join(raw for _, raw in seq) == prefixed.encode() for seq in sequences
    )
    return sequences if is_lossless else [[], []]


def alignment_summaries(rows):
    """Return ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` for each row."""
    alignments = []
    for doc_id, text in rows:
        a, b = sequences = tokenize_with_both(text)
        byte_to_token = (
            [i for i, (_, raw) in enumerate(seq) for _ in raw] for seq in sequences
        )
        links = [(a[i][0], b[j][0]) for i, j in set(zip(*byte_to_token))]
        end_offsets = [
            list(accumulate(len(raw) for _, raw in seq)) for seq in sequences
        ]
        shared_ends = set(end_offsets[0]) & set(end_offsets[1])
        formatted = (
            "".join(
                f"{token_id}{' ' if end in shared_ends else ','}"
                for (token_id, _), end in zip(seq, ends)
            )
            for seq, ends in zip(sequences, end_offsets)
        )
        groups = ";".join(map("|".join, zip(*map(str.split, formatted))))
        alignments.append(
            ((doc_id, len(a), len(b), len(shared_ends), len(links)), links, groups)
        )
    counts = Counter(link for _, links, _ in alignments for link in links)
    max_counts = Counter()
    for (_, b_id), n in counts.items():
        max_counts[b_id] = max(max_counts[b_id], n)
    best_links = {link for link, n in counts.items() if n == max_counts[link[1]]}
    return [
        (
            *stats,
            sum(link in best_links for link in links),
            sum(map(counts.get, links)),
            groups,
        )
        for stats, links, groups in alignments
    ]


def phrase_counts(rows, max_length):
    """Count ``(lang, *words)`` n-grams in ``(text, lang)`` rows; ``(lang,)`` is the word total."""
    counts = Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for tokens in map(lower_words, re.split(r"[.,;:!?\x0A-\x0D]", text or "")):
            counts[(lang,)] += len(tokens)
            for n in range(1, max_length + 1):
                counts.update(
                    (lang, *tokens[i : i + n]) for i in range(len(tokens) - n + 1)
                )
    return counts


def collocations(rows, min_count=30):
    """Return sorted ``(lang, rank, phrase, a, l, r, n, score)`` for ``(text, lang)`` rows."""
    counts = phrase_counts(rows, 4)
    max_enclosing_counts = Counter()
    candidates = {
        key: freq for key, freq in counts.items() if len(key) > 2 and freq >= min_count
    }
    for (lang, *tokens), freq in candidates.items():
        for n in range(2, len(tokens)):
            for subphrase in (
                (lang, *tokens[i : i + n]) for i in range(len(tokens) - n + 1)
            ):
                max_enclosing_counts[subphrase] = max(
                    max_enclosing_counts[subphrase], freq
                )
    scored = []
    for (lang, *tokens), freq in candidates.items():
        splits = [
            (counts[(lang, *tokens[:k])], counts[(lang, *tokens[k:])])
            for k in range(1, len(tokens))
        ]
        min_split = min(splits, key=lambda split: 2_000_000 * freq // sum(split))
        if 100 * max_enclosing_counts[(lang, *tokens)] < 80 * freq:
            scored.append(
                (
                    lang,
                    -(2_000_000 * freq // sum(min_split)),
                    -freq,
                    " ".join(tokens),
                    min_split,
                )
            )
    ranks, ranked = Counter(), []
    for lang, neg_score, neg_freq, phrase, min_split in sorted(scored):
        ranks[lang] += 1
        ranked.append(
            (
                lang,
                ranks[lang],
                phrase,
                -neg_freq,
                *min_split,
                counts[(lang,)],
                -neg_score,
            )
        )
    return ranked
