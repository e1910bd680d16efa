"""Generate small input tables that are far dirtier than real data. All names, texts and corruptions are synthetic.

Values are sampled from small domains so that ties, nulls, duplicates and boundary values occur frequently.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from xml.sax.saxutils import escape, quoteattr

import pyarrow.parquet as pq

from tests.support import make_arrow_table
from tickertone.sources.dataset import INPUT_TABLES

START = datetime(2025, 12, 20, tzinfo=UTC)
SEARCH_END = datetime(2026, 1, 12, tzinfo=UTC).timestamp()

COINS = [
    ("arvo", "Arvo", "arv"),
    ("arvo", "Arvo Classic", "ARV"),
    ("arvo-bridged", "Arvo (Bridged)", "arv"),
    ("elan", "Élan.fi", "el"),
    ("plus", "Plus+", "p_s"),
    ("ΟΔΟΣ", "Οδος", "οδσ"),
    ("rocket", "🚀", "$rk"),
    ("", "", "nil"),
]
LEXICON = [
    ("good", 1.9, "term"),
    ("bad", -2.5, "term"),
    ("süß", 2.0, "term"),
    ("meh", 0.1, "term"),
    ("🚀", 2.2, "term"),
    ("very", 0.0, "booster"),
    ("barely", 0.0, "dampener"),
    ("not", 0.0, "negator"),
    ("isn't", 0.0, "negator"),
]
WORDS = """
    good GOOD Good, (bad) BAD!! SÜß süß meh 🚀 x🚀y very VERY barely not isn't 'not' but BUT, ! -- “good”
    Arvo arvo's ARV $ARV WARV ARV_2 arv Classic (Bridged) (Bridged)x ÉLAN.FI élanXfi EL el Plus+ Plus+1 P_S ΟΔΟΣ οδοσ
    a$RK $RK NIL the market
""".split() + ["Arvo Classic", "arvo (bridged)s"]
MARKUP = [
    "<b>",
    "</p\n>",
    "<>",
    "a < b",
    "&amp;amp;",
    "&lt;i&gt;",
    "&copy",
    "&#146;",
    "&nbsp;",
    "&nope;",
    "&#x1F680;",
]
FEED_DATES = [
    "Sat, 3 Jan 2026 10:00:00 GMT",
    "Mon, 03 Jan 2026 23:30 PDT",
    "4 Jan 2026 00:10:05 +0530",
    "2026-01-05T01:02:03.999-08:00",
    "2026-01-05T00:00:00Z",
    "Tue, 31 Feb 2026 10:00:00 UT",
    "2026-01-05",
    "soon",
    "",
]
MISTYPED_VALUES = ["12", "NaN", True, {"usd": 3}, [1], 2.5, 7.0, None]


class RandomDataGenerator(random.Random):
    def pick(self, *values, null=0.1):
        return None if self.random() < null else self.choice(values)

    def instant_text(self, days=20, step_hours=3):
        timestamp = START + timedelta(
            hours=step_hours * self.randrange(days * 24 // step_hours)
        )
        variants = [
            timestamp.isoformat(),
            timestamp.astimezone(timezone(timedelta(hours=2))).isoformat(),
        ]
        variants += [
            f"{timestamp:%Y-%m-%dT%H:%M:%S}.000Z",
            (timestamp - timedelta(microseconds=1)).isoformat(),
        ]
        return self.pick(*variants * 6, "", "pending", null=0.04)

    def sentence(self, extra_words=()):
        words = self.choices([*WORDS, *extra_words], k=self.randrange(9))
        return self.pick("".join(word + self.choice("      \n") for word in words))

    def stamp(self):
        run_id = self.pick(
            "20251220T000000Z",
            "20251221T060000Z",
            "20251231T235959Z",
            "20251340T000000Z",
            "manual",
        )
        return {"_run_id": run_id, "_ingested_at": self.instant_text(step_hours=48)}

    def sentiment(self):
        return {
            "sentiment_compound": self.pick(-1.0, -0.3125, 0.0, 0.0005, 0.25, 1.0, 7.5),
            "sentiment_label": self.pick(
                "positive",
                "negative",
                "positive",
                "negative",
                "neutral",
                "Positive",
                "",
            ),
        }

    def quote(self):
        coin_id, name, symbol = self.choice(COINS)
        return {
            "coin_id": self.pick(coin_id),
            "symbol": self.pick(symbol),
            "name": self.pick(name),
            "market_cap_rank": self.pick(1, 2, 2**31),
            "current_price": self.pick(
                *[1.0, 1.1, 1.25, 1.6, 2.0] * 3, 0.0, -1.0, 1e7, 2e7
            ),
            "market_cap": self.pick(100.0, 200.0, 0.0),
            "total_volume": self.pick(5.0, 6.5),
            "high_24h": self.pick(2.0, 3.0),
            "low_24h": self.pick(0.5),
            "price_change_percentage_24h": self.pick(-1.5),
            "circulating_supply": self.pick(1e21),
            "last_updated": self.instant_text(),
        }

    def article(self):
        return {
            "article_id": self.pick(*(f"a{i}" for i in range(90)), ""),
            "feed": self.pick("wire", "Wire", "ledger"),
            "title": self.pick(
                "", "good news", *[f"{self.sentence()}{self.randrange(99)}"] * 60
            ),
            "summary": self.sentence(),
            "link": self.pick(
                "", *[f"https://news.example/{self.randrange(1500)}"] * 5
            ),
            "published_at": self.pick(self.instant_text(), null=0.3),
            **self.sentiment(),
            "coin_id": self.pick(
                "arvo", "arvo", "elan", "plus", "unpriced", "__market__", null=0.2
            ),
        }

    def raw_post(self):
        ages = (0, 1.5, 3600, 3600, 86400.000001, 7 * 86400 - 1, 7 * 86400, -1)
        return {
            "id": self.pick(*(f"p{i}" for i in range(70)), ""),
            "title": self.sentence(),
            "selftext": self.pick(*[self.sentence()] * 20, "🚀 " * 2600 + "Plus+1"),
            "author": self.pick(
                "bot", "bot", "Bot", "[deleted]", "", f"user{self.randrange(40)}"
            ),
            "score": self.pick(-3, 0, 5, self.randrange(500), 2**31 - 1, 2**31),
            "upvote_ratio": self.pick(0.5, 1.0),
            "num_comments": self.pick(0, 2, 40),
            "created_utc": self.pick(
                *(SEARCH_END - age for age in ages), 0.0, -0.25, 1e15
            ),
            "url": self.pick("https://img.example/1.png"),
            "permalink": self.pick("/r/CoinCommons/1/", ""),
        }

    def post(self):
        post = self.raw_post()
        created_utc = self.pick(
            *[self.instant_text(step_hours=24)] * 5,
            "2026-01-05T12:00:00Z",
            "1969-12-31T23:59:59Z",
        )
        coin_id = self.pick("arvo", "arvo", "elan", "rocket", "unpriced")
        identifiers = {
            "post_id": post.pop("id"),
            "coin_id": coin_id,
            "subreddit": self.pick("CoinCommons"),
        }
        return identifiers | post | {"created_utc": created_utc} | self.sentiment()

    def entry(self):
        return {
            "title": self.pick(*[self.sentence(MARKUP)] * 4, "Arvo is good", "<br>"),
            "link": self.pick(
                "https://news.example/?a=1&b=2", "https://news.example/ä", ""
            ),
            "summary": self.pick(*[self.sentence(MARKUP)] * 20, "é " * 1100 + "Arvo"),
            "published": self.pick(*FEED_DATES),
            "updated": self.pick(*FEED_DATES),
        }

    def drifted(self, record):
        """Return a copy of the record with occasional schema drift: missing, unexpected or mistyped fields."""
        field = self.choice(
            [
                name
                for name in record
                if name not in ("last_updated", "published_at", "_ingested_at")
            ]
        )
        changes = self.choice(
            [{}] * 4 + [{"extra": {"a": [1]}}, {field: self.choice(MISTYPED_VALUES)}]
        )
        return {
            name: value
            for name, value in (record | changes).items()
            if self.random() > 0.02
        }

    def response(self, body):
        bad_responses = [
            (500, body),
            (None, None),
            (200, None),
            (200, body[: len(body) * 2 // 3]),
            (200, f"{body} and more"),
        ]
        status, body = self.choice(
            [(200, body)] * 18 + [(304, body), (200, "<html/>"), *bad_responses]
        )
        return {"status": status, "body": body}

    def rss(self):
        field_to_tag = {
            "title": "title",
            "link": "link",
            "summary": "description",
            "published": "pubDate",
        }
        items = (
            self.elements(self.entry(), field_to_tag) + "<m:title>other</m:title>"
            for _ in range(self.randrange(7))
        )
        items_xml = "".join(f"<item>{item}</item>" for item in items)
        return f'<?xml version="1.0"?>\n<rss xmlns:m="urn:m"><channel><title>Feed</title>{items_xml}</channel></rss>'

    def atom(self):
        entries_xml = ""
        for entry in (self.entry() for _ in range(self.randrange(7))):
            link = f"<link {self.choice(['', 'rel=' + quoteattr('alternate')])} href={quoteattr(entry['link'] or '')}/>"
            fields_xml = self.elements(
                entry, {name: name for name in entry if name != "link"}
            )
            entries_xml += f'<entry><link rel="self" href="x"/>{link}<link href="second"/>{fields_xml}</entry>'
        return f'<feed xmlns="urn:made-up">{entries_xml}</feed>'

    def elements(self, entry, field_to_tag):
        values = {
            tag: entry[field]
            for field, tag in field_to_tag.items()
            if entry[field] is not None
        }
        escaped = {
            tag: self.choice([escape(value), f" <![CDATA[{value}]]>\n"])
            for tag, value in values.items()
        }
        return "".join(
            f'<{tag} type="html">{text}</{tag}>' for tag, text in escaped.items()
        )

    def page(self):
        children = [
            {"data": self.drifted(self.raw_post())} for _ in range(self.randrange(12))
        ]
        children += self.choice(
            [[], [], [{}, None], [3, {"data": "gone"}, {"data": self.raw_post()}]]
        )
        page = {
            "data": {
                "after": self.pick("next", "next", "next", ""),
                "children": children,
            }
        }
        return json.dumps(
            self.choice(
                [page] * 12 + [{}, {"data": 1}, {"data": {"children": {}}}, [page]]
            )
        )


def write_edge_case_tables(folder, seed=1):
    rng = RandomDataGenerator(seed)
    record_factories = {"markets": rng.quote, "news": rng.article, "posts": rng.post}
    run_ids = [
        f"202601{day}T{hour}0000Z"
        for day in (15, 16, 17)
        for hour in ("00", "06", "12")
    ]
    tables = {name: [] for name in INPUT_TABLES}

    def make_landing_path(source, day):
        return f"{source}/2025-12-{day}/{source}_202512{day}T000000Z.json"

    for source, make_record in record_factories.items():
        for day in rng.choices((20, 22, 23, 24), k=900 if source == "markets" else 450):
            lineage = {
                "_source_file": make_landing_path(source, day),
                "_file_modified_at": START,
            }
            tables[f"raw_{source}"].append(
                make_record()
                | rng.stamp()
                | lineage
                | {"_loaded_at": START.replace(day=day)}
            )
        # Day 21 is late-arriving data, day 24 is already loaded, and day 27 contains only blank lines.
        for day in (21, 24, 25, 26, 27):
            for line_no in range(1, 41):
                line = json.dumps(
                    rng.drifted(make_record() | rng.stamp()),
                    ensure_ascii=rng.random() < 0.5,
                )
                bad_lines = [
                    line[:-9],
                    line + line,
                    f"[{line}]",
                    f"{line} x",
                    "null",
                    "{'a': 1}",
                    "{}",
                    "",
                    "  ",
                ]
                text = " " if day == 27 else rng.choice([line] * 30 + bad_lines)
                tables["landing_lines"].append(
                    (
                        make_landing_path(source, day),
                        START + timedelta(days=9 * day),
                        line_no,
                        text,
                    )
                )

    for run_id in run_ids:
        quotes = [
            rng.drifted({"id": quote.pop("coin_id")} | quote)
            for quote in (rng.quote() for _ in range(12))
        ]
        body = json.dumps(
            {
                run_ids[2]: [],
                run_ids[3]: {"error": 1},
                run_ids[4]: [*quotes, 3, None, "{}"],
            }.get(run_id, quotes)
        )
        if run_id != run_ids[0]:
            tables["market_payloads"].append({"run_id": run_id} | rng.response(body))
        for feed in ("wire", "ledger", "digest", "atomic")[
            : 4 * (run_id != run_ids[1])
        ]:
            feed_xml = rng.atom() if feed == "atomic" else rng.rss()
            tables["feed_payloads"].append(
                {"run_id": run_id, "feed": feed} | rng.response(feed_xml)
            )
        for coin_id in ("arvo", "elan", "plus", "rocket")[: 4 * (run_id != run_ids[1])]:
            request = {"run_id": run_id, "coin_id": coin_id, "subreddit": "CoinCommons"}
            pages = [page for page in (1, 2, 3, 4) if rng.random() > 0.08]
            tables["listing_payloads"] += [
                request | {"page_no": page} | rng.response(rng.page()) for page in pages
            ]

    for row_id in range(250):
        fetched_at = START + timedelta(days=rng.randrange(20))
        tables["news_entries"].append(
            {"entry_id": row_id, "feed": "wire", "fetched_at": fetched_at} | rng.entry()
        )
        tables["forum_posts"].append(
            rng.raw_post()
            | {"subreddit": rng.choice(["CoinCommons", "coincommons", "x"])}
        )
        label = rng.pick("positive", "neutral", "negative", "Positive")
        tables["headline_labels"].append((row_id, rng.sentence(), fetched_at, label))
    tables["sentiment_lexicon"] = LEXICON

    for name, rows in tables.items():
        if name.startswith("raw_") or name.endswith(("_payloads", "_posts")):
            rows += rng.choices(rows, k=len(rows) // 5)
            rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(INPUT_TABLES[name], rows), folder / f"{name}.parquet"
        )
    return folder
