"""Synthetic tables with low-cardinality values, so that ties, duplicates and gaps are common."""

import random
from datetime import timedelta

from airtally.schemas import SNAPSHOT_HEADER
from tests.builders import (
    EDGE_CASE_TEXTS,
    RUN_STARTED_AT,
    fields,
    item,
    lookup,
    page,
    to_tsv,
)

_IDS = [*map(str, range(1, 13)), "01", "1 ", ""]
_LOGINS = [*"abcdefghijklmnopqrstuvwxyzABC", "", None]
_BROADCASTER_TYPES = ["partner", "affiliate", "", None]
_CURSORS = ["", None, "a", "b", "c", "d", "e"]


class _RandomRowGenerator(random.Random):
    def moment(self):
        return RUN_STARTED_AT + timedelta(
            seconds=1800 * self.randrange(-100, 100) + self.choice([0, 0, 1])
        )

    def failure(self):
        return self.choice(
            [{}] * 9 + [{"status": 429}, {"status": None}, {"body": '{"data": ['}]
        )

    def observation(self):
        streamer_id = self.choice([*_IDS, "1", "1", "1", None])
        return {
            "captured_at": self.choice(
                [str(self.moment())] * 20 + ["", "2024-02-30 00:00:00"]
            ),
            "stream_id": self.choice([*_IDS, None]),
            "streamer_user_id": streamer_id,
            "streamer_login_name": self.choice(
                [f"own{streamer_id}"] * 12 + [self.choice(_LOGINS)]
            ),
            "streamer_start_time": self.choice(
                [f"{self.moment().isoformat()}Z", "None", None]
            ),
            "streamer_title": self.choice([*EDGE_CASE_TEXTS, None]),
            "game_id": self.choice([*_IDS, *"xyz", "1", "1", None]),
            "game_name": self.choice(["Chess", "chess", "Go", "", None]),
            "stream_language": self.choice(["en", "EN", "", None]),
            "maturity": self.choice(["True", "False", "None", "", None]),
            "viewer_count": self.choice(
                ["0", "0", "9", "10", "010", "100"] * 3 + ["None", None]
            ),
        }

    def profile(self):
        return {
            "user_id": self.choice(_IDS[::2] + ["99"]),
            "login": self.choice(_LOGINS),
            "broadcaster_type": self.choice(_BROADCASTER_TYPES),
            "created_at": self.choice([f"{self.moment().isoformat()}Z", None]),
        }

    def lookup(self):
        record = {
            "login": self.choice(["a", "b", None]),
            "broadcaster_type": self.choice(_BROADCASTER_TYPES),
        }
        records = self.choice(
            [[], [record], [record], [record, {"login": "unrelated"}]]
        )
        lookup_time = self.moment() + timedelta(microseconds=self.choice([0, 0, 1, -1]))
        return lookup(
            self.choice(_IDS[:1] * 9 + _IDS[2:]),
            *records,
            at=lookup_time,
            **self.failure(),
        )

    def page(self):
        items = [
            item(self.choice(_IDS), self.choice(_IDS)) for _ in range(self.randrange(4))
        ]
        run_started_at = RUN_STARTED_AT + timedelta(
            hours=7 * self.randrange(20), microseconds=self.choice([0, 250_000])
        )
        request_cursor = self.choice(_CURSORS)
        next_cursor = self.choice(_CURSORS[1:])
        return page(
            request_cursor,
            next_cursor,
            items,
            run_started_at,
            self.randrange(3),
            **self.failure(),
        )

    def landed_file(self, file_index, observations):
        records = [
            fields(row) for row in self.choices(observations, k=self.randrange(6))
        ]
        records += self.choice([[], [], [[]], [["torn", "a\r\nb"]], [[""] * 15]])
        self.shuffle(records)
        text = to_tsv([SNAPSHOT_HEADER, *records])
        run_started_at = RUN_STARTED_AT + timedelta(hours=21 * file_index)
        return {
            "file_name": f"stream_{run_started_at:%Y%m%d%H%M%S}{self.choice(['.tsv'] * 4 + ['.tsv.bak'])}",
            "landed_at": self.moment() + timedelta(microseconds=self.randrange(2)),
            "file_text": self.choice(
                [text, text, text[: self.randrange(len(text))].rstrip("\r")]
            ),
        }


def generate_tables(seed):
    generator = _RandomRowGenerator(seed)
    observations = [generator.observation() for _ in range(500)]
    lookups = [generator.lookup() for _ in range(120)]
    files = [
        generator.landed_file(file_index, observations[350:])
        for file_index in range(25)
    ]
    duplicate_files = [
        {**file, "file_name": f"again_{file['file_name']}"} for file in files[:8]
    ]
    return {
        "stream_history": observations[:430] + observations[:40],
        "landing_files": files + duplicate_files,
        "feed_pages": [generator.page() for _ in range(180)],
        "user_profiles": [generator.profile() for _ in range(14)],
        "user_lookups": lookups + lookups[:20],
    }
