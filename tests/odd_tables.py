"""Small input tables that consist mostly of edge cases.

All IDs, chat texts, model replies and corrupted lines in this module are synthetic test data.
"""

import json
import math
import random
from datetime import datetime, timedelta

from convolytics.schemas import CHAT_LOG, PROFILE_FIELDS

PAIRS = [
    ("guest", "ada"),
    ("guest", "bea"),
    ("guest", "b_c"),
    ("a_b", "c"),
    ("a", "b_c"),
    ("a", "ada"),
    ("A", "ada"),
    ("a ", "bea"),
    ("", "ada"),
    ("", ""),
    ("é", "bea"),
    ("\U0001f600", "bea"),
    ("\uff5e", "bea"),
    ('x,"y"\n', "c"),
]
INVALID_PAIRS = [(None, "ada"), ("a", None), ("!", "ada"), ("\u3000!\t", "bea")]
UNMATCHED_PAIRS = [("!", "ada"), ("gone", "ada")]
KNOWN_WORDS = ["tea", "cake", "blåbær", "hi", "likes", "ok"]
TEXTS = [
    None,
    None,
    None,
    "",
    " \u00a0",
    "Hi THE you",
    "tea, tea and cake?",
    "a photo set for you",
    "Blåbær 42 see_you",
    'say "hi", \\ back\r\nnow ',
    "NULL",
    "cafe\u0301 \U0001f600 谢谢",
    "x System: renewed",
    "system: lower case",
]
MESSAGE_GAPS = [
    *[timedelta(0)] * 2,
    *[timedelta(seconds=90.5), timedelta(minutes=25)] * 3,
    timedelta(hours=4),
    timedelta(hours=4, microseconds=1),
    timedelta(hours=48),
    timedelta(hours=48, microseconds=1),
    timedelta(days=16),
]
PURCHASE_VALUES = [
    *[(0.0, False, 0.0)] * 4,
    (None, None, None),
    (math.nan, False, math.nan),
    (9.99, False, 0.0),
    (9.99, True, 9.99),
    (25.0, True, 20.0),
    (25.0, None, 0.0),
    (0.0, True, 5.0),
    (math.nan, True, None),
    (0.0, False, -3.5),
]
# This local time does not exist in America/New_York because of the DST transition.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 15)


def _make_chat_log(rng):
    rows = []
    for pair in PAIRS + INVALID_PAIRS:
        timestamp = DST_GAP_TIME
        for _ in range(60 if pair == PAIRS[0] else rng.choice([1, 4, 25, 50])):
            rows.append(
                (
                    *pair,
                    timestamp,
                    *rng.choices(TEXTS, k=2),
                    *rng.choice(PURCHASE_VALUES),
                )
            )
            timestamp += rng.choice(MESSAGE_GAPS)
    burst_rows = [
        (*PAIRS[0], DST_GAP_TIME, f"burst {n}", "ok", *rng.choice(PURCHASE_VALUES))
        for n in range(90)
    ]
    rows += [
        *burst_rows,
        (*PAIRS[1], None, "no time", None, 5.0, True, 5.0),
        (
            *PAIRS[2],
            DST_GAP_TIME,
            "long \U0001f600 tea " * 2_500,
            None,
            0.0,
            False,
            0.0,
        ),
        ("quiet", "ada", DST_GAP_TIME, "System: joined", None, 5.0, True, 5.0),
        ("blank", "ada", DST_GAP_TIME, "", None, 0.0, False, 0.0),
    ]
    rng.shuffle(rows)
    chat_log = [(7 * index - 100, *row) for index, row in enumerate(rows)]
    duplicate_row = (3, *PAIRS[0], DST_GAP_TIME, "again", "tea", 9.99, True, 9.99)
    return chat_log + rng.choices(chat_log, k=25) + [duplicate_row] * 90


def _make_chat_updates(rng, chat_log):
    rows = []
    for update_id in range(60):
        msg_id = rng.choice([rng.choice(chat_log)[0], 90_000 + rng.randrange(8)])
        _, fan, model, timestamp, *rest = rng.choice(chat_log)
        new_timestamp = timestamp and timestamp + rng.choice(MESSAGE_GAPS)
        rows.append(
            (update_id, rng.randint(1, 2), msg_id, fan, model, new_timestamp, *rest)
        )
    blank_row = next(row for row in chat_log if row[1] == "blank")
    return [*rows, *rows[:5], (99, 1, *blank_row[:4], None, None, *blank_row[6:])]


def _make_export_lines(rng, chat_log):
    overrides = [
        {"msg_id": None},
        {"msg_id": "7"},
        {"msg_id": 2**63},
        {"datetime": "2024-02-30 10:00:00"},
        {"datetime": "2024-03-01T10:00:00.25"},
        {"datetime": 20240301},
        {"purchased": 1},
        {"purchased": 2},
        {"purchased": "true"},
        {"price": 5},
        {"price": "5"},
        {"fan_id": ["a"]},
        {"client": {"v": 1}},
    ]
    lines = [None, "", "# resumed", "[]", "{}", "null", "{'msg_id': 1}"]
    for row in chat_log[:80]:
        values = [None if value != value else value for value in row]
        record = {
            **dict(zip(CHAT_LOG.names, values)),
            **rng.choice([{}, rng.choice(overrides)]),
        }
        line = json.dumps(record, default=str, ensure_ascii=rng.random() < 0.5)
        corrupt_lines = [line[:-9], line + " x", line.replace("price", "Price")]
        lines.append(rng.choice([line] * 8 + corrupt_lines))
    return [(index, f"day-{index % 3}.jsonl", line) for index, line in enumerate(lines)]


def _make_message_log(rng, chat_log):
    rows = []
    for msg_id, fan, model, timestamp, text, _, price, _, revenue in chat_log[:150]:
        raw_timestamps = [str(timestamp), str(timestamp).replace(" ", "T")] * 5 + [
            None,
            "2024-03-10",
            "soon",
        ]
        rows.append(
            (msg_id, fan, model, rng.choice(raw_timestamps), text, price, 0, revenue)
        )
    return rows + rows[:9]


def _make_profile_field(rng):
    valid_values = [
        "Likes tea; asks often.",
        "Likes tea. Paid 9.50 once",
        "Élan for cake",
        "Not mentioned",
    ]
    return rng.choice(
        valid_values * 6
        + [None, "", " . ", "Brief", " not MENTIONED ", "Not mentioned."]
    )


def _make_replies(rng):
    rows = []
    for pair in PAIRS + UNMATCHED_PAIRS:
        for chunk_idx, attempt in [(0, 1), (0, 2), (0, 4), (1, 1), (1, 3), (2, 2)]:
            profile = {
                field: _make_profile_field(rng)
                for field in PROFILE_FIELDS
                if rng.random() < 0.8
            }
            text = json.dumps(profile)
            parsable_replies = [text, f" ```json\n{text}\n```", text.replace('"', "“")]
            invalid_replies = [
                None,
                None,
                None,
                "",
                "null",
                "[1]",
                text[:-4],
                '{"life_events": 5}',
            ]
            reply = rng.choice(parsable_replies * 3 + invalid_replies)
            error = rng.choice(["timeout", None]) if reply is None else None
            token_counts = {
                "prompt_tokens": 9,
                "completion_tokens": attempt % 2 or None,
            }
            usage = rng.choice([None, token_counts])
            called_at = DST_GAP_TIME + rng.choice(MESSAGE_GAPS)
            rows.append((*pair, chunk_idx, attempt, called_at, error, reply, usage))
    too_short_row = (
        "quiet",
        "ada",
        0,
        1,
        DST_GAP_TIME,
        None,
        '{"life_events": "Brief"}',
        None,
    )
    return [*rows, *rows[:7], too_short_row]


def _make_profile_entries(rng):
    rows = []
    for entry_id in range(16):
        pair = rng.choice([*PAIRS[3:], ("gone", "bea")])
        fields = [_make_profile_field(rng) for _ in PROFILE_FIELDS]
        run_no = rng.randint(1, 3)
        saved_at = DST_GAP_TIME + rng.choice(MESSAGE_GAPS)
        rows.append((entry_id, *pair, run_no, saved_at, *fields))
    return rows + rows[:4]


def build():
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)

    def make_vector(dim=64):
        return [rng.gauss(0, 0.125) for _ in range(dim)]

    chat_log = _make_chat_log(rng)
    shared_vector = make_vector()
    invalid_vectors = [
        None,
        [],
        make_vector(63),
        *([value, *make_vector(63)] for value in (math.nan, math.inf, None)),
    ]
    keys = [(*pair, stage) for pair in PAIRS + UNMATCHED_PAIRS for stage in (1, 2, 3)]
    embeddings = [*invalid_vectors, [0.0] * 64, *[shared_vector] * 12]
    embeddings += [make_vector() for _ in keys[len(embeddings) :]]
    rng.shuffle(embeddings)
    scores = [None, math.nan, 0.0, 0.3, 1.0]
    return {
        "chat_log": chat_log,
        "chat_updates": _make_chat_updates(rng, chat_log),
        "chat_export_lines": _make_export_lines(rng, chat_log),
        "message_log": _make_message_log(rng, chat_log),
        "llm_replies": _make_replies(rng),
        "profile_cache": _make_profile_entries(rng),
        "stage_vectors": [
            (*key, embedding) for key, embedding in zip(keys, embeddings)
        ],
        "pair_features": [(*pair, *rng.choices(scores, k=2)) for pair in PAIRS[2:]],
        "cluster_anchors": [
            (40, shared_vector),
            (7, shared_vector),
            (-1, make_vector()),
            (12, make_vector()),
        ],
        "search_requests": [
            (1, None, False, shared_vector),
            (2, "ada", True, make_vector()),
            (3, "nobody", False, make_vector()),
            (4, "", False, make_vector()),
        ],
        "word_vectors": [(word, make_vector(32)) for word in KNOWN_WORDS],
        "prompt_templates": [
            ("default", "Notes.", "<\U0001f600", ">", 130, 30),
            ("tight", "Be brief.", "", "", 14, 10),
        ],
    }
