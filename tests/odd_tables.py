"""Generate small random tables covering the edge cases that the schemas allow.

All values are synthetic, and the invalid ones are intentional. Low cardinality produces many
ties and hot keys. Some batches are valid, so that loads have rows to write.
"""

import json
import random
from datetime import timedelta
from itertools import count

from tests import builders as b

TITLES = [
    None,
    "",
    "demo",
    "Demo ",
    "SIG: système\td'information",
    'l\'"IA"\n🤖',
    "data science",
    "Ｚ",
]
CHANNEL_TITLES = [
    None,
    "",
    "Hot",
    "Hot",
    "Hot",
    "hot",
    " Hot",
    "Géo",
    "Ge\u0301o",
    "🛰",
    "Ｚ",
]
CHANNEL_IDS = [None, "", "hot", "hot", "hot", "c1", "c2", "c3", "C3"]
TAGS = [
    None,
    "",
    " ",
    "gis",
    " GIS ",
    "\tgis",
    "machine learning",
    "Géomatique",
    "a|b",
    *"pqrstu",
]
COUNTS = [None, 0, 0, 1, 7, 7, 60, 900, -3, 2**40]
VALID_COUNT_STRINGS = ["0", "7", "7", " 12\t", "+5", "007", str(2**40)]
INVALID_COUNT_STRINGS = [
    None,
    "",
    "-4",
    "1.0",
    "1e3",
    "1 204",
    "١٢",
    "9" * 20,
    "\x0012",
]
DURATIONS = [
    None,
    "",
    "PT",
    "P1D",
    "PT4M",
    "P2DT3H4M5S",
    "PT1S\n",
    "pt1s",
    f"PT{'9' * 19}H",
]
VALID_TIMESTAMPS = [
    "2022-11-30T00:30:00+01:00",
    "2022-11-30T00:00:00Z",
    "2024-02-29T23:59:59.123456-05:30",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2023-02-29T00:00:00Z",
    "2023-01-01T24:00:00Z",
    "2023-01-01",
    "soon",
]
TOPICS = ["GEOMATIQUE", "IA", "DATA"]
PUBLISH_TIMES = [
    *map(
        b.at,
        [
            "2014-12-31 23:59:59",
            "2015-01-01",
            "2021-12-31 23:30",
            "2022-11-29 23:59:59",
        ],
    ),
    *map(
        b.at, ["2022-11-29 23:59:59.5", "2022-11-30", "2023-03-05", "2026-04-20 12:00"]
    ),
]
STORED_VIDEO_IDS = [f"v{number}" for number in range(60)] + [
    "",
    "V1",
    "v1 ",
    "é",
    "Ｚ",
    "🛰",
]
NEW = [f"n{number}" for number in range(15)]
STAMPS = ["", "20260102_000000", "20260102_0000001", "2026: a/b [c] 100%", "z", "é"]


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.serial = count(1)

    def all(self) -> dict[str, list[dict]]:
        term_topics = [*TOPICS, "IA", "ia", "DATA"]
        bounds = [
            (None, None),
            (PUBLISH_TIMES[1], PUBLISH_TIMES[3]),
            (PUBLISH_TIMES[5], None),
            PUBLISH_TIMES[::-7],
        ]
        # Some facts and links are orphans: their catalog row is missing or arrives late.
        ids = [*STORED_VIDEO_IDS, NEW[0], "stray"]
        tables = {
            "dim_video": [
                b.video(video_id, **self.described()) for video_id in STORED_VIDEO_IDS
            ],
            "fact_video_stats": [
                fact for video_id in ids for fact in self.history(video_id)
            ],
            "video_topic": [
                b.link(video_id, topic)
                for video_id in ids
                for topic in self.some([*TOPICS, "DATA "], 3)
            ],
            "search_terms": [
                b.term(*id_and_topic) for id_and_topic in enumerate(term_topics)
            ],
            "publication_windows": [
                {
                    "window_id": window_id,
                    "published_after": after,
                    "published_before": before,
                }
                for window_id, (after, before) in enumerate(bounds)
            ],
            "search_pages": self.with_copies(self.search_pages()),
            "video_items": self.with_copies(self.items()),
            "detail_pages": self.with_copies(self.detail_pages()),
            **self.staged(),
        }
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables

    def some(self, values: list, max_count: int) -> list:
        return self.random.sample(values, self.random.randint(0, max_count))

    def either(self, valid: list, invalid: list, faulty: bool):
        return self.pick(invalid if faulty and self.random.random() < 0.4 else valid)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return (
            rows
            + self.random.choices(rows, k=len(rows) // 5)
            + [rows[0]] * (len(rows) // 2)
        )

    def tags(self) -> list | None:
        return self.pick(
            [None, *(self.random.choices(TAGS, k=size) for size in (0, 1, 2, 3, 9))]
        )

    def described(self) -> dict:
        return {
            "title": self.pick(TITLES),
            "channel_id": self.pick(CHANNEL_IDS),
            "channel_title": self.pick(CHANNEL_TITLES),
            "published_at": self.pick(PUBLISH_TIMES),
            "category_id": self.pick([None, "27", "28"]),
            "duration_sec": self.pick(
                [None, 0, 3, 9, 15, 239, 240, 1200, 1201, 2**31 - 1]
            ),
            "default_language": self.pick([None, "fr", "fr", "FR", "en"]),
            "region": self.pick([None, "FR", "🛰" * 5]),
            "tags": self.tags(),
            "first_seen_at": self.pick(
                [None, b.at("2026-01-01"), b.at("2026-05-20 23:59")]
            ),
        }

    def history(self, video_id: str) -> list[dict]:
        days = sorted(self.some([day for day in range(-20, 2) if day != -9], 21))
        facts, views = [], 0
        for day in days:
            views += self.pick([0, 1, 5, 5, 5, -2, 400])
            reported_views = self.either([views], COUNTS, faulty=video_id < "v3")
            facts.append(
                b.fact(
                    video_id, day, reported_views, self.pick(COUNTS), self.pick(COUNTS)
                )
            )
        return facts

    def search_pages(self) -> list[dict]:
        pages = []
        for run in (1, 3, 5, 8, 20):
            for term in (0, 1, 2, 3, 99) + ((4,) if run == 5 else ()):
                pool = [
                    None,
                    "",
                    "never answered",
                    *self.random.sample(STORED_VIDEO_IDS + NEW, 30),
                ]
                for _ in range(self.random.randint(1, 6)):
                    hits = self.pick([None, [], *[self.random.choices(pool, k=50)] * 4])
                    page_no = self.random.randint(1, 3)
                    window = self.pick([1, 1, 1, 2])
                    page_id = next(self.serial) * 30_000
                    pages.append(
                        b.search_page(page_id, run, term, hits, page_no, window)
                    )
        pages[1]["items"] = [None, {"id": None}, {"id": {"videoId": "v1"}}]
        return pages

    def items(self) -> list[dict]:
        discoveries = [(run, "discovery") for run in (1, 3, 5, 7, 8)]
        snapshots = [(run, "snapshot") for run in (0, 2, 3, 4, 6, 9, 10)]
        items = []
        for run, kind in sorted([*discoveries, *snapshots, (11, "manual")]):
            faulty = run in (4, 5, 11)
            ids = [None, "unasked", *self.random.sample(STORED_VIDEO_IDS + NEW, 50)] + [
                "v1"
            ] * 30 * faulty
            items += [
                self.item(run, kind, video_id, faulty or video_id == "unasked")
                for video_id in ids
            ]
        return items

    def item(self, run: int, kind: str, video_id: str | None, faulty: bool) -> dict:
        item = b.item(
            next(self.serial),
            run,
            video_id,
            self.either(VALID_COUNT_STRINGS, INVALID_COUNT_STRINGS, faulty),
            day_number=self.pick([0, run % 4, run]),
            kind=kind,
            likeCount=self.either(
                [None, "n/a", *VALID_COUNT_STRINGS], INVALID_COUNT_STRINGS, faulty
            ),
            title=self.pick(TITLES[:3] + TITLES[5:6]),
            channelId=self.pick(CHANNEL_IDS) if faulty else f"own {video_id}",
            channelTitle=self.pick(
                CHANNEL_TITLES if faulty else [None, str(video_id)[:2]]
            ),
            publishedAt=self.either(VALID_TIMESTAMPS, INVALID_TIMESTAMPS, faulty),
            categoryId=self.either([None, "27"], ["123456"], faulty),
            defaultAudioLanguage=self.pick([None, "", "fr"]),
            defaultLanguage=self.pick([None, "", "en"]),
            tags=self.tags(),
            content_details=self.pick(
                [None, *({"duration": text} for text in DURATIONS)]
            ),
        )
        item["fetched_at"] += timedelta(
            seconds=self.pick([0, 0, 599.999999, 600, 64800])
        )
        if faulty and self.random.random() < 0.2:
            item[self.pick(["snippet", "statistics"])] = None
        return item

    def detail_pages(self) -> list[dict]:
        pages = []
        for run in (30, 31, 32, 33):
            resources = [
                {
                    "id": item["id"],
                    "etag": {"unknown": [1]},
                    "snippet": item["snippet"],
                    "contentDetails": item["content_details"],
                    "statistics": self.pick([item["statistics"], {"viewCount": 2**40}]),
                }
                for video_id in self.random.sample(
                    STORED_VIDEO_IDS + NEW, 30 * (run != 33)
                )
                for item in [self.item(run, "snapshot", video_id, faulty=run == 31)]
            ]
            bodies = [
                json.dumps({"items": resources[:10] + [None, {}]}, indent=2),
                json.dumps(
                    {"kind": "list", "items": resources[10:20]}, ensure_ascii=False
                ),
                json.dumps({"items": resources[20:]})[:-1],
                json.dumps({"items": resources[20:]}) + " trailing",
                *[
                    None,
                    "",
                    "null",
                    "[]",
                    "<html></html>",
                    '{"error": {}}',
                    '{"items": null}',
                ],
            ]
            pages += [
                b.detail_page(next(self.serial), run, body, run % 2) for body in bodies
            ]
        return pages

    def staged(self) -> dict[str, list[dict]]:
        videos, facts, links = [], [], []
        for batch_index, stamp in reversed(list(enumerate(STAMPS))):
            faulty = batch_index in (1, 2)
            ids = STORED_VIDEO_IDS[:10] + NEW[: 5 + batch_index]
            bad_ids = [None, "", "x" * 21, "v30", "nowhere"]
            for video_id in ids + self.some(ids, 5):
                values = self.described() | {
                    "published_at": self.either(
                        VALID_TIMESTAMPS, INVALID_TIMESTAMPS, faulty
                    ),
                    "duration_sec": self.either(
                        [None, 5], [-1, 2**31, -(2**31) - 1], faulty
                    ),
                    "definition": self.either(["hd", "🛰🛰"], ["hd "], faulty),
                }
                dim_video_id = self.either([video_id], bad_ids[:3], batch_index == 1)
                videos.append(
                    b.staged_video(next(self.serial), stamp, dim_video_id, **values)
                )
            for video_id in ids * (1 + faulty):
                snapshot_date = self.either(
                    ["2026-05-30", "2026-06-09"], [None, "", "2026-6-1"], faulty
                )
                views = self.either([0, 5, 2**40], [None, -1], faulty)
                fact_video_id = self.either([video_id], bad_ids, faulty)
                facts.append(
                    b.staged_fact(
                        next(self.serial), stamp, fact_video_id, snapshot_date, views
                    )
                )
                for _ in range(2 * (0 < batch_index < 5)):
                    topic = self.either(TOPICS, [None, "", "ia", "T" * 21], faulty)
                    links.append(
                        b.staged_link(next(self.serial), stamp, fact_video_id, topic)
                    )
        return {"staged_dim": videos, "staged_facts": facts, "staged_topics": links}
