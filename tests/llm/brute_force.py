"""Pure-Python reference implementations of the exact corpus operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations, groupby

WHITESPACE_TOKEN_PATTERN = rb"[^\x20\x09-\x0D]+"
ALPHANUMERIC_TOKEN_PATTERN = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text, pattern=WHITESPACE_TOKEN_PATTERN):
    return re.findall(pattern, (text or "").encode().lower())


def make_shingles(tokens, width):
    if not tokens:
        return set()
    starts = range(max(len(tokens) - width + 1, 1))
    return {tuple(tokens[start : start + width]) for start in starts}


def find_jaccard_pairs(texts, width, threshold):
    """Return each document's shingle set and the id pairs that meet the Jaccard threshold."""
    min_similarity = Fraction(str(threshold))
    shingles = {
        doc_id: make_shingles(words(text), width) for doc_id, text in texts.items()
    }
    pairs = set()
    for a, b in combinations(sorted(shingles), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= min_similarity * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            pairs.add((a, b))
    return shingles, pairs


def components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def jaccard_classes(texts, width, threshold):
    shingles, pairs = find_jaccard_pairs(texts, width, threshold)
    return {
        (doc_id, len(shingles[doc_id]), label)
        for doc_id, label in components(shingles, pairs).items()
    }


def remove_repeated_spans(texts, length):
    """Return the removed spans and remaining bytes for each document."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\x01" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        result[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return result


def contamination(texts, items, width):
    """Return each document's word count, matched word positions and matched benchmark item ids."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        for ngram in make_shingles(words(text, ALPHANUMERIC_TOKEN_PATTERN), width):
            ngram_index[ngram].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    result = {}
    for doc_id, text in texts.items():
        tokens = words(text, ALPHANUMERIC_TOKEN_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if ids := ngram_index.get(tuple(tokens[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(
                        str(item_id) for item_id in ids if item_id is not None
                    )
        result[doc_id] = len(tokens), sorted(hit_positions), sorted(matched_ids)
    return result


def unigram_scores(texts, is_held_out):
    """Return per-document token counts (total, in-vocabulary, training) and add-one log10 probability."""
    tokens = {doc_id: [*words(text), None] for doc_id, text in texts.items()}
    counts = Counter(
        token
        for i, doc_tokens in tokens.items()
        if not is_held_out(i)
        for token in doc_tokens
    )
    total = counts.total()
    return {
        doc_id: (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in doc_tokens
            ),
        )
        for doc_id, doc_tokens in tokens.items()
    }


def url_verdict(url, rules, default="allow"):
    """Return the URL's host, path, most specific matching rule and verdict by checking every rule."""
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (
            len(domain + prefix),
            len(domain),
            verdict == "block",
            domain + prefix,
            verdict,
        )
        for domain, prefix, verdict in rules
        if (domain in ("", host) or host.endswith("." + domain))
        and path.startswith(prefix)
    ]
    return (
        (host, path, *max(matching_rules)[3:])
        if matching_rules
        else (host, path, None, default)
    )


def find_periodic_runs(tokens, min_repeats=4, min_length=6):
    """Return all periodic runs as ``(start, length, period)`` by checking every period and position."""
    period_by_span = {}
    for period in range(1, len(tokens) // min_repeats + 1):
        start = 0
        for is_equal, group in groupby(a == b for a, b in zip(tokens, tokens[period:])):
            length = len(list(group))
            if is_equal and length + period >= max(min_length, min_repeats * period):
                period_by_span.setdefault((start, length + period), period)
            start += length
    runs = [(*span, period) for span, period in period_by_span.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(tokens, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(token for i, token in enumerate(tokens) if i not in dropped)


def find_turn_errors(rows):
    """Return the first error, or None, for each of a conversation's ordered ``(turn, role, text)`` rows."""
    errors = []
    for index, (_, role, text) in enumerate(rows):
        stripped = text.strip(" \t\n\v\f\r")
        checks = {
            "blank": not stripped,
            "duplicate": any(row[1:] == (role, text) for row in rows[:index]),
            "truncated": not stripped.endswith((".", "!", "?")),
        }
        errors.append(
            next((name for name, has_error in checks.items() if has_error), None)
        )
    return errors


def _min_cost_alignment(rows, errors, target_roles, costs):
    """Return the cost, audit string and messages of the cheapest alignment to the target role initials."""
    rerole_cost, delete_cost, insert_cost, truncated_cost = costs
    role_names = {"u": "user", "a": "assistant"}

    @cache
    def align(i, j):
        edits = []
        if i < len(rows):
            edits.append((delete_cost, "D", (), 1, 0))
        if j < len(target_roles) and target_roles[j] in role_names:
            edits.append(
                (insert_cost, "I", ((None, role_names[target_roles[j]], ""),), 0, 1)
            )
        if i < len(rows) and j < len(target_roles) and errors[i] in (None, "truncated"):
            (turn, role, text), penalty = rows[i], truncated_cost if errors[i] else 0
            if role[:1] == target_roles[j]:
                edits.append((penalty, "K", (rows[i],), 1, 1))
            if target_roles[j] in role_names:
                edits.append(
                    (
                        rerole_cost + penalty,
                        "R",
                        ((turn, role_names[target_roles[j]], text),),
                        1,
                        1,
                    )
                )
        candidates = (
            [(0, "", ())]
            if (i, j) == (len(rows), len(target_roles))
            else [(math.inf, "", ())]
        )
        for *head, di, dj in edits:
            candidates.append(tuple(a + b for a, b in zip(head, align(i + di, j + dj))))
        return min(candidates, key=lambda candidate: candidate[:2])

    return align(0, 0)


def repair_conversation(rows, costs=(3, 4, 3, 3)):
    """Return the repair metrics, audit string and messages by aligning to every valid role sequence."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    errors = find_turn_errors(rows)
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    role_sequences = [
        prefix + "ua" * n for n in range(1, len(rows) + 2) for prefix in ("", "s")
    ]
    alignments = (
        _min_cost_alignment(rows, errors, roles, costs)
        for roles in ["", *role_sequences]
    )
    cost, audit, messages = min(alignments, key=lambda alignment: alignment[:2])
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])
    )
    error_counts = [errors.count(name) for name in ("blank", "duplicate", "truncated")]
    return (gaps, *error_counts, illegal_transitions, cost, audit), list(messages)


def transcript_digest(messages):
    return hashlib.sha256(
        "\n".join(f"{r}:{t}" for _, r, t in messages).encode()
    ).hexdigest()
