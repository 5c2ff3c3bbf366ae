"""Small edge-case input tables with frequent key collisions and boundary values.

All names and texts, including the corrupt payloads, are synthetic.
"""

import json
import random

from chatdigest.functions.times import to_millis
from tests.support import (
    to_datetime,
    post,
    receipt,
    format_index_time,
    make_topic_record,
)

WORDS = (
    "build Build BUILD deploy hotfix. invoice approval? café CAFÉ! the a isn't can’t v2.1 e-mail 1,000 foo_bar "
    '星雲 Привет 𝒜 😀 é ... "quoted" back\\slash \\n no break wide　space null % ² ١٢'
).split(" ")
SEPARATORS = [" "] * 8 + ["  ", "\n", "\t", "\r\n", "\x0b", "\f "]
CHAT_IDS = [-1001000000007] * 4 + [-1001000000008, -5, 9_007_199_254_740_993, 12]
CHAT_NAMES = [
    "General",
    "General",
    "general",
    "General ",
    "",
    'The "A" crew',
    "～",
    "😀",
    *"abcdefg",
]
USERNAMES = ["ada", "Ada", "", 'q"\\', "line\nbreak", "zoë", *"hijklmn"]

# DST transitions, range boundaries, a cursor position, and the starts of a local day, week and month.
BOUNDARY_EPOCHS = [
    to_millis(timestamp) // 1000
    for timestamp in (
        "1970-01-01T00:00Z 2023-10-29T01:00Z 2024-01-01T00:00Z 2024-01-07T23:00Z 2024-03-10T10:00Z "
        "2024-03-31T01:00Z 2024-04-30T22:00Z 2024-05-01T00:00Z 2024-05-06T07:00Z 2024-07-01T00:00Z"
    ).split()
]
OFFSET_SECONDS = [0, 0, 0, -1, 1, 899, 900, 1800, 3600, 3601, 5402]
BAD_EPOCHS = [0.0, 0.5, -0.5, -86400.0, 253402300800.0, 1.7e12, 1e300]
BAD_TIMES = ["", "yesterday", "2024-02-30T10:00:00.000+01", "2024-03-01"]


def tables(seed=0, size=400):
    """Generate the test rows, keyed by table name."""
    generator = _RowGenerator(seed)
    index_rows = [generator.document(7 * i) for i in range(size)]
    return {
        "message_index": generator.shuffled(index_rows),
        "topic_records": [generator.record(3 * i) for i in range(size)],
        "chat_messages": generator.with_copies(
            [generator.message(float("nan"), float("inf")) for _ in range(size)]
        ),
        "bot_updates": generator.with_copies(
            [generator.update(5 * i) for i in range(size)]
        ),
        "send_receipts": generator.with_copies(
            [generator.receipt(i) for i in range(2 * size)]
        ),
        "theme_labels": [
            {"doc_seq": row["doc_seq"], "theme": generator.choice("xyz")}
            for row in index_rows[::3]
        ],
    }


class _RowGenerator(random.Random):
    def mostly(self, value):
        return None if self.random() < 0.08 else value

    def shuffled(self, rows):
        return self.sample(rows, len(rows))

    def with_copies(self, rows):
        return self.shuffled(rows + self.choices(rows, k=len(rows) // 8))

    def seconds(self):
        return self.choice(BOUNDARY_EPOCHS) + self.choice(OFFSET_SECONDS)

    def number(self):
        return self.mostly(self.choice([0, 0, 1, 2**31 - 1, -(2**31), *range(30)]))

    def text(self):
        num_words = self.choice(
            [0, 0, 1, 2, 3, 5, 9, 10, 11, 25] * 3 + [149, 150, 151, 511, 512]
        )
        vocabulary = (
            [word for word in WORDS if word[-1] not in ".!?"]
            if num_words > 100
            else WORDS
        )
        padding = ["", "", *SEPARATORS]
        body = "".join(
            self.choice(SEPARATORS) * bool(i) + self.choice(vocabulary)
            for i in range(num_words)
        )
        return self.mostly(
            self.choice(padding) + body + self.choice(padding)
            if self.random() < 0.3
            else body
        )

    def message(self, *extra_bad_epochs):
        sender = {
            "username": self.mostly(self.choice(USERNAMES)),
            "id_sender": self.mostly(self.randrange(14)),
        }
        epoch = self.seconds() + self.choice([0.0, 0.0, 0.25, 0.999])
        return {
            "id_message": self.number(),
            "text": self.text(),
            "sender": self.mostly(sender),
            "chat": self.mostly(self.choice(CHAT_NAMES)),
            "id_chat": self.mostly(self.choice(CHAT_IDS)),
            "timestamp": self.mostly(
                self.choice([*BAD_EPOCHS, *extra_bad_epochs])
                if self.random() < 0.1
                else epoch
            ),
        }

    def document(self, doc_seq):
        row = {**self.message(), "doc_seq": doc_seq, "summary": self.text()}
        timestamp = format_index_time(
            self.seconds() + self.choice([0] * 6 + [0.001, -0.001]),
            self.choice([0, 1, 2, -11, 14]),
        )
        row["timestamp"] = self.mostly(
            self.choice(BAD_TIMES) if self.random() < 0.05 else timestamp
        )
        for name in ("text", "summary"):
            row[f"{name}_length"] = self.mostly(
                self.choice([len(row[name] or "")] * 8 + [99, 100, 999, 1000])
            )
        return row

    def record(self, offset):
        fields = self.message()
        if self.random() < 0.25:
            name, bad_value = self.choice(
                [
                    *(("id_message", value) for value in ("7", 2**31, 1.5, True, [1])),
                    *(("id_chat", value) for value in ("-5", 2**63, {})),
                    *(
                        ("sender", value)
                        for value in (
                            "bob",
                            3,
                            [],
                            {},
                            {"id_sender": "x", "username": 42},
                        )
                    ),
                    *(
                        ("timestamp", value)
                        for value in ("1714521600", 1714521600, False)
                    ),
                    *(
                        (name, value)
                        for name in ("text", "chat", "Text", "extra")
                        for value in (42, True)
                    ),
                ]
            )
            fields[name] = bad_value
        fields = dict(
            self.sample(list(fields.items()), len(fields) - (self.random() < 0.1))
        )
        payload = json.dumps(
            fields, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        if self.random() < 0.2:
            truncated = [
                payload[: self.randrange(len(payload))],
                payload[:-1],
                payload.partition("name")[0][:-1],
            ]
            payload = self.choice(
                [
                    None,
                    "",
                    " ",
                    "not json",
                    "{}",
                    "42",
                    "null",
                    f"[{payload}]",
                    *truncated * 3,
                ]
            )
        return make_topic_record(
            offset,
            payload,
            self.choice(BOUNDARY_EPOCHS[1:])
            + self.choice(OFFSET_SECONDS)
            + self.choice([0, 60.0009]),
        )

    def post(self, **fields):
        names = {
            name: self.choice([None, None, "", "Ada", "Byron"])
            for name in ("title", "first_name", "last_name")
        }
        chat = self.mostly({"id": self.mostly(self.choice(CHAT_IDS)), **names})
        message_id = self.number()
        reply_to = self.choice(
            [self.number(), None, *[max((message_id or 0) - self.randrange(4), 0)] * 4]
        )
        seconds = self.mostly(self.seconds() + self.choice([0, 0.5, 0.999999]))
        return post(
            message_id,
            self.text(),
            chat,
            self.mostly(self.randrange(14)),
            reply_to,
            seconds,
            **fields,
        )

    def update(self, update_id):
        random_value = self.random()
        edited_message = self.post(
            edit_date=to_datetime(self.mostly(BOUNDARY_EPOCHS[2] + self.randrange(3)))
        )
        return {
            "update_id": update_id,
            "message": self.post() if random_value < 0.75 else None,
            "edited_message": edited_message if 0.7 < random_value < 0.95 else None,
        }

    def receipt(self, receipt_id):
        status = self.choice([200, 200, 400, 429, 502, None])
        seconds = (
            self.choice(BOUNDARY_EPOCHS[1:])
            + self.choice(OFFSET_SECONDS)
            + self.choice([0, 0.0004, 0.0009, 0.001])
        )
        return receipt(
            receipt_id,
            self.number(),
            status,
            seconds,
            self.mostly(self.choice(CHAT_IDS)),
        )
