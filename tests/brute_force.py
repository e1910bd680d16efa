"""Slow pure-Python reference implementations of jobs that are hard to express in SQL. They share no logic with the library."""

import hashlib
import html
import json
import math
import string
from datetime import UTC, datetime, timedelta
from email.utils import parsedate_to_datetime
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tickertone.schemas import (
    ARTICLE_RECORD,
    FEED_ENTRY,
    LANDED,
    MARKET_RECORD,
    POST_RECORD,
    RAW_POST,
)

SITE = "https://forum.example"


def select_fields(row, names):
    return {name: row[name] for name in names}


def distinct(rows):
    return list({tuple(row.items()): row for row in rows}.values())


def strip_html(markup):
    text, rest = "", markup or ""
    while rest:
        tag_end = rest.find(">") if rest[0] == "<" else -1
        text, rest = (
            (text + " ", rest[tag_end + 1 :])
            if tag_end > 1
            else (text + rest[0], rest[1:])
        )
    return " ".join(html.unescape(text).split())


def parse_feed_time(text):
    for parser in (datetime.fromisoformat, parsedate_to_datetime):
        try:
            timestamp = parser(text or "")
        except ValueError:
            continue
        if timestamp.tzinfo:
            return timestamp.astimezone(UTC).isoformat(timespec="seconds")
    return None


def resolve_publication_time(entry):
    parsed = [
        (parse_feed_time(entry[field]), field)
        for field in ("published", "updated")
        if parse_feed_time(entry[field])
    ]
    return dict(
        zip(("published_at", "taken_from"), parsed[0] if parsed else (None, None))
    )


def articles(entries):
    for entry in entries:
        cleaned = {
            "title": strip_html(entry["title"]),
            "summary": strip_html(entry["summary"])[:2000],
        }
        article = entry | resolve_publication_time(entry) | cleaned
        if article["title"] and article["link"]:
            natural_key = "|".join(select_fields(article, ["link", "title"]).values())
            yield article | {
                "article_id": hashlib.new("sha1", natural_key.encode()).hexdigest()
            }


def make_scorer(lexicon):
    kinds = {entry["token"]: entry["kind"] for entry in lexicon}
    valences = {
        entry["token"]: entry["valence"]
        for entry in lexicon
        if entry["kind"] == "term" and entry["valence"]
    }

    def score(text):
        if not (text or "").split():
            return {"sentiment_compound": None, "sentiment_label": None}
        words = [
            word
            for raw_word in text.split()
            if (word := raw_word.strip(string.punctuation))
        ]
        tokens = [word.lower() for word in words]
        total = 0.0
        for i, token in enumerate(tokens):
            if token in valences:
                preceding_kinds = [
                    kinds.get(other) for other in tokens[max(0, i - 3) : i]
                ]
                has_caps_emphasis = words[i].isupper() and any(map(str.islower, text))
                boost = 0.733 * has_caps_emphasis + 0.293 * (
                    preceding_kinds.count("booster") - preceding_kinds.count("dampener")
                )
                valence = valences[token] + (boost if valences[token] > 0 else -boost)
                valence *= (-0.74) ** preceding_kinds.count("negator")
                total += valence * (
                    1.5 if "but" in tokens[:i] else 0.5 if "but" in tokens else 1
                )
        total += math.copysign(0.292 * min(text.count("!"), 4), total) * (
            abs(total) > 1e-9
        )
        compound = round(total / math.sqrt(total**2 + 15), 4)
        label = ("neutral", "positive", "negative")[
            (compound >= 0.05) - (compound <= -0.05)
        ]
        return {"sentiment_compound": compound, "sentiment_label": label}

    return score


def headline_and_summary(article):
    return (article["title"] or "") + (
        ". " + article["summary"] if article["summary"] else ""
    )


def contains_phrase(text, phrase, ignore_case):
    def is_word_char(index):
        return 0 <= index < len(text) and (text[index].isalnum() or text[index] == "_")

    if ignore_case:
        text, phrase = (value.lower().replace("ς", "σ") for value in (text, phrase))
    start = text.find(phrase)
    while start >= 0:
        if all(
            is_word_char(boundary - 1) != is_word_char(boundary)
            for boundary in (start, start + len(phrase))
        ):
            return True
        start = text.find(phrase, start + 1)
    return False


def get_searchable_coins(quotes):
    return {
        coin
        for quote in quotes
        if all(coin := (quote["coin_id"], quote["name"], quote["symbol"]))
    }


def tag_article(article, coins):
    text = article["title"] + " " + article["summary"]
    by_name = {
        coin_id for coin_id, name, _ in coins if contains_phrase(text, name, True)
    }
    by_ticker = {
        coin_id
        for coin_id, _, symbol in coins
        if len(symbol) > 2 and contains_phrase(text, symbol.upper(), False)
    }
    return [article | {"coin_id": coin_id} for coin_id in by_name | by_ticker or {None}]


def parse_epoch_seconds(seconds):
    try:
        return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)
    except (OverflowError, TypeError):
        return None


def search_hits(posts, coins, subreddit, until):
    hits = {}
    for post in posts:
        created = parse_epoch_seconds(post["created_utc"])
        if (
            post["id"]
            and post["subreddit"].lower() == subreddit
            and created
            and until - timedelta(7) < created <= until
        ):
            for field in ("title", "selftext"):
                for coin_id, *phrases in coins:
                    if any(
                        contains_phrase(post[field] or "", phrase, True)
                        for phrase in phrases
                    ):
                        hits.setdefault((post["id"], coin_id), []).append(
                            (created, field == "title")
                        )
    columns = ("post_id", "coin_id", "created_at", "in_title")
    return [
        dict(zip(columns, (*key, *map(max, zip(*matches)))))
        for key, matches in hits.items()
    ]


def parse_json(text, expected_type):
    try:
        value = json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, expected_type) else None


def cast_value(value, data_type):
    if data_type == "string":
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
    if type(value) not in (int, float):
        return None
    return (
        float(value)
        if data_type == "double"
        else int(value) if value == int(value) else None
    )


def cast_record(record, schema):
    return {
        name: cast_value(record.get(name), data_type)
        for name, data_type in schema.items()
    }


def parse_landing_lines(lines, source):
    return [
        cast_record(parse_json(line["line_text"], dict) or {}, LANDED[source])
        | {
            "_source_file": line["file_path"],
            "_file_modified_at": line["file_modified_at"],
        }
        for line in lines
        if line["file_path"].startswith(source) and line["line_text"].strip()
    ]


def bronze_after_load(tables, source):
    existing_rows = [
        {name: row[name] for name in row if name != "_loaded_at"}
        for row in tables[f"raw_{source}"]
    ]
    loaded_files = {row["_source_file"] for row in existing_rows}
    return existing_rows + [
        row
        for row in parse_landing_lines(tables["landing_lines"], source)
        if row["_source_file"] not in loaded_files
    ]


def find_line_errors(text, schema):
    record = parse_json(text, dict)
    if record is None:
        return {None: "malformed"} if text.strip() else {}
    errors = {name: "missing_field" for name in schema if name not in record}
    for name, value in record.items():
        if name not in schema:
            errors[name] = "unknown_field"
        elif cast_value(value, schema[name]) != value:
            errors[name] = "wrong_type"
    return errors


def get_failure_reason(response, content):
    if response["status"] is None or response["status"] >= 400:
        return "http_error" if response["status"] else "no_response"
    return "unreadable" if content is None else None


def quotes_by_run(payloads):
    coins_by_run = {
        row["run_id"]: coins
        for row in payloads
        if not get_failure_reason(row, coins := parse_json(row["body"], list))
    }
    return {
        run_id: [
            cast_record(coin | {"coin_id": coin.get("id")}, MARKET_RECORD)
            for coin in coins
            if isinstance(coin, dict)
        ]
        for run_id, coins in coins_by_run.items()
    }


def parse_feed_document(body):
    def find_children(node, name):
        return [child for child in node.childNodes if child.nodeName == name]

    def get_text(node, name):
        return "".join(
            part.data
            for child in find_children(node, name)[:1]
            for part in child.childNodes
        )

    def parse_atom_entry(node):
        links = [
            link
            for link in find_children(node, "link")
            if link.getAttribute("rel") in ("", "alternate")
        ]
        href = links[0].getAttribute("href") if links else ""
        return [href if name == "link" else get_text(node, name) for name in FEED_ENTRY]

    try:
        root = minidom.parseString(body or "").documentElement
    except ExpatError:
        return None
    if root.nodeName == "rss":
        items = [
            item
            for channel in find_children(root, "channel")
            for item in find_children(channel, "item")
        ]
        entries = [
            [
                get_text(item, name)
                for name in ("title", "link", "description", "pubDate", None)
            ]
            for item in items
        ]
    elif root.nodeName == "feed":
        entries = map(parse_atom_entry, find_children(root, "entry"))
    else:
        return None
    return [
        {
            name: value.strip(" \t\r\n") or None
            for name, value in zip(FEED_ENTRY, values)
        }
        for values in entries
    ]


def feed_entries(payloads):
    return [
        select_fields(row, ["run_id", "feed"]) | {"entry_no": entry_no} | entry
        for row in distinct(payloads)
        if not get_failure_reason(row, entries := parse_feed_document(row["body"]))
        for entry_no, entry in enumerate(entries, 1)
    ]


def extract_search_results(payloads):
    """Return the posts from successful searches and a failure record for each failed search."""

    def get_field(value, name, expected_type):
        return (
            value[name]
            if isinstance(value, dict) and isinstance(value.get(name), expected_type)
            else expected_type()
        )

    payloads_by_key = {
        (row["run_id"], row["coin_id"], row["page_no"]): row for row in payloads
    }
    posts, failures = [], []
    for run_id, coin_id in {key[:2] for key in payloads_by_key}:
        posts_by_id = {}
        for page_no in (1, 2, 3):
            row = payloads_by_key.get((run_id, coin_id, page_no))
            page = row and parse_json(row["body"], dict)
            if reason := get_failure_reason(row, page) if row else "missing_page":
                failures.append(
                    ("posts", run_id, coin_id, page_no, row and row["status"], reason)
                )
                posts_by_id = {}
                break
            for child_no, child in enumerate(
                get_field(get_field(page, "data", dict), "children", list), 1
            ):
                post = cast_record(get_field(child, "data", dict), RAW_POST)
                metadata = select_fields(
                    row, ["run_id", "coin_id", "subreddit", "page_no"]
                ) | {"child_no": child_no}
                posts_by_id.setdefault(
                    post["id"], metadata | {"post_id": post.pop("id")} | post
                )
            if not get_field(page, "data", dict).get("after"):
                break
        posts += [post for post_id, post in posts_by_id.items() if post_id]
    return posts, failures


def extract_records(tables):
    """Return the records that extraction writes to the landing zone, with ingestion metadata, keyed by source."""
    quotes = quotes_by_run(tables["market_payloads"])
    score = make_scorer(tables["sentiment_lexicon"])
    news = [
        (
            row["run_id"],
            select_fields(row | score(headline_and_summary(row)), ARTICLE_RECORD),
        )
        for article in articles(feed_entries(tables["feed_payloads"]))
        for row in tag_article(
            article, get_searchable_coins(quotes.get(article["run_id"], []))
        )
    ]
    posts = []
    for post in extract_search_results(tables["listing_payloads"])[0]:
        created = parse_epoch_seconds(post["created_utc"])
        post |= score(post["title"]) | {"created_utc": created and created.isoformat()}
        post |= {
            "selftext": (post["selftext"] or "")[:5000],
            "permalink": SITE + (post["permalink"] or ""),
        }
        posts.append((post["run_id"], select_fields(post, POST_RECORD)))
    markets = [(run_id, quote) for run_id in quotes for quote in quotes[run_id]]
    return {
        source: [
            record
            | {
                "_run_id": run_id,
                "_ingested_at": datetime.fromisoformat(run_id).isoformat(),
            }
            for run_id, record in records
            if run_id in quotes
        ]
        for source, records in {
            "markets": markets,
            "news": news,
            "posts": posts,
        }.items()
    }


def diff_rows(old_rows, new_rows, keys):
    """Yield one row per key in either version, with its change type. Floats are compared to ten decimal places."""

    def round_floats(row):
        return {
            name: round(value, 10) if isinstance(value, float) else value
            for name, value in row.items()
        }

    old, new = (
        {tuple(select_fields(row, keys).values()): row for row in rows}
        for rows in (old_rows, new_rows)
    )
    for key, row in (old | new).items():
        if key in old and key in new:
            yield row | {
                "change_type": (
                    "unchanged"
                    if round_floats(old[key]) == round_floats(row)
                    else "updated"
                )
            }
        else:
            yield row | {"change_type": "inserted" if key in new else "deleted"}
