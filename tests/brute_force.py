"""Row-at-a-time Python reference implementations of the jobs that cannot be expressed in SQL."""

from __future__ import annotations

import ast
import hashlib
import json
import re
import warnings
from collections import defaultdict
from collections.abc import Iterator
from datetime import UTC, date, datetime, timedelta
from urllib.parse import urlsplit
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat
from zoneinfo import ZoneInfo

from tests.support import read_table_rows

KOLKATA = ZoneInfo("Asia/Kolkata")

TEXT_FIELDS = (
    "title",
    "link",
    "id",
    "summary",
    "published",
    "author",
    "tags",
    "media_content",
)


def article_key(title: str | None, source: str) -> str:
    return hashlib.sha256(
        (("nan" if title is None else title) + source).encode()
    ).hexdigest()


def local_date(timestamp: datetime | None) -> date | None:
    return timestamp and timestamp.astimezone(KOLKATA).date()


def first_row_per_key(
    rows: list[dict], key_columns: tuple, order_by: tuple = ()
) -> list[dict]:
    first_by_key = {}
    for row in sorted(rows, key=lambda row: [row[name] for name in order_by]):
        first_by_key.setdefault(tuple(row[name] for name in key_columns), row)
    return list(first_by_key.values())


def parse_publication_time(published: str | None) -> datetime | None:
    text = (published or "").strip(" ").upper()
    rfc822_match = re.fullmatch(
        r"(?:[A-Z]+, )?(\d\d?) (\w{3}) (\d\d)?(\d\d) (\d\d:\d\d(?::\d\d)?)"
        r"(?: ([+-]\d\d:?[0-5]\d|GMT|UTC|Z|IST))?",
        text,
    )
    iso_pattern = (
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?"
    )
    try:
        if rfc822_match:
            day, month, century, year, time_of_day, zone = rfc822_match.groups("")
            parsed_date = datetime.strptime(
                f"{day} {month} {century or 20}{year}", "%d %b %Y"
            ).date()
            text = f"{parsed_date} {time_of_day}" + {
                "GMT": "Z",
                "UTC": "Z",
                "IST": "+05:30",
            }.get(zone, zone)
        elif not re.fullmatch(iso_pattern, text):
            return None
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    timestamp = timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=KOLKATA)
    return (
        timestamp.astimezone(UTC)
        if abs(timestamp.utcoffset()) <= timedelta(hours=18)
        else None
    )


def parse_literal_dicts(text: str | None) -> list[dict] | None:
    try:
        with warnings.catch_warnings(action="ignore"):
            value = ast.literal_eval(text)
    except Exception:
        return None
    return (
        [item for item in value if type(item) is dict] if type(value) is list else None
    )


def text_or_none(value) -> str | None:
    return value if isinstance(value, str) else None


def first_two_terms(terms: list) -> dict:
    return dict(zip(("term1", "term2"), [*terms, None, None]))


def restored(row: dict) -> dict:
    """Convert a text bronze row's "nan" strings to nulls and parse its load date."""
    date_match = re.fullmatch(r"(\d\d)-(\d\d)_(\d{4})", row["load_date"])
    try:
        load_date = date_match and date(*map(int, reversed(date_match.groups())))
    except ValueError:
        load_date = None
    null_fields = {name: None for name in TEXT_FIELDS if row[name] == "nan"}
    return row | null_fields | {"load_date": load_date}


def silver_row(bronze_row: dict) -> dict:
    row = restored(bronze_row)
    terms = [
        text_or_none(tag["term"])
        for tag in parse_literal_dicts(row["tags"]) or []
        if "term" in tag
    ]
    tags = "No Tag" if row["tags"] is None else row["tags"]
    return (
        row
        | first_two_terms(terms)
        | {"tags": tags, "pub_date": parse_publication_time(row["published"])}
    )


def serving_row(row: dict, run_date: date) -> dict:
    """Enrich a silver row with keyword-based sentiment and its local publication date."""
    text = (
        row["summary"]
        if row["summary"] and "href" not in row["summary"]
        else row["title"]
    )
    words = re.findall("[a-z]+", (text or "").lower())
    n_pos = sum(word in ("gain", "growth", "profit", "strong") for word in words)
    n_neg = sum(word in ("fall", "loss", "slump", "weak") for word in words)
    sentiment = (
        "neutral" if n_pos == n_neg else "positive" if n_pos > n_neg else "negative"
    )
    return row | {
        "text_for_analysis": text,
        "sentiment": None if text is None else sentiment,
        "score": (
            None if text is None else (abs(n_pos - n_neg) + 1) / (n_pos + n_neg + 2)
        ),
        "pubdate": local_date(row["pub_date"]),
        "transform_date": run_date,
    }


def parse_response(response: dict) -> tuple[str, list[dict] | None]:
    """Return a response's outcome and, for a valid feed, its parsed entries."""
    if response["status"] is None:
        return "no_answer", None
    if response["status"] >= 400:
        return "http_error", None
    root = _parse_xml_root(response["body"] or b"")
    if root is None or root.tag not in ("rss", "feed"):
        return "corrupt", None
    if root.tag == "rss":
        outcome, entries = "rss", map(
            _parse_rss_item, _find_elements(root, "channel", "item")
        )
    else:
        outcome, entries = "atom", map(_parse_atom_entry, _find_elements(root, "entry"))
    return outcome, [
        with_load_metadata(response, entry, position)
        for position, entry in enumerate(entries)
    ]


def document_entries(
    data_dir: str,
    outcomes: tuple[str, ...] = ("rss", "atom"),
    table: str = "feed_responses",
) -> list[dict]:
    parsed = map(parse_response, read_table_rows(data_dir, table))
    return [
        entry for outcome, entries in parsed if outcome in outcomes for entry in entries
    ]


def registered(data_dir: str, rows: list[dict]) -> list[dict]:
    sources = {feed["source"] for feed in read_table_rows(data_dir, "feed_registry")}
    return [row for row in rows if row["source"] in sources]


def loaded_articles(data_dir: str, table: str = "feed_responses") -> list[dict]:
    """Return the earliest entry for each article from the registered feeds."""
    entries = registered(data_dir, document_entries(data_dir, table=table))
    return first_row_per_key(
        entries, ("unique_id",), ("fetched_at", "response_id", "feed_pos")
    )


def published(entry: dict, run_date: date) -> dict:
    derived = first_two_terms(entry["terms"]) | {
        "pub_date": parse_publication_time(entry["published"])
    }
    return serving_row(entry | derived, run_date)


def published_articles(data_dir: str, run_date: date) -> list[dict]:
    return [published(entry, run_date) for entry in loaded_articles(data_dir)]


def all_fields(
    element: Element, path: tuple[str, ...] = ()
) -> Iterator[tuple[str, str]]:
    """Yield the path and text of each attribute and leaf element of an entry, in order."""
    for name, value in element.attrib.items():
        if not re.match("xmlns(:|$)", name):
            yield "/".join([*path, f"@{name}"]), _strip(value)
    for child in element:
        if len(child) == 0:
            yield "/".join([*path, child.tag]), _strip(child.text or "")
        yield from all_fields(child, (*path, child.tag))


def _parse_xml_root(body: bytes) -> Element | None:
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(body.decode("utf-8-sig", "replace").lstrip(" \t\r\n"), True)
    except expat.ExpatError:
        return None
    return builder.close()


def _find_elements(element: Element, *path: str) -> list[Element]:
    matches = [element]
    for name in path:
        matches = [child for parent in matches for child in parent if child.tag == name]
    return matches


def _strip(text: str | None) -> str | None:
    return text and text.strip(" \t\r\n")


def _text(item: Element, *paths: str) -> str | None:
    matches = [
        element for path in paths for element in _find_elements(item, *path.split("/"))
    ]
    return _strip(matches[0].text or "") if matches else None


def _attribute_values(item: Element, tag: str, attribute: str) -> list[str]:
    return list(
        filter(
            None, (_strip(child.get(attribute)) for child in _find_elements(item, tag))
        )
    )


def _parse_rss_item(item: Element) -> dict:
    return {
        "element": item,
        "title": _text(item, "title"),
        "link": _text(item, "link"),
        "id": _text(item, "guid"),
        "summary": _text(item, "description", "content:encoded"),
        "published": _text(item, "pubDate"),
        "author": _text(item, "author", "dc:creator"),
        "terms": list(
            filter(None, (_strip(tag.text) for tag in _find_elements(item, "category")))
        ),
        "media_urls": _attribute_values(item, "media:content", "url"),
    }


def _parse_atom_entry(item: Element) -> dict:
    links = [
        x
        for x in _find_elements(item, "link")
        if _strip(x.get("rel", "alternate")) == "alternate"
    ]
    return {
        "element": item,
        "title": _text(item, "title"),
        "link": _strip(links[0].get("href")) if links else None,
        "id": _text(item, "id"),
        "summary": _text(item, "summary", "content"),
        "published": _text(item, "published"),
        "author": _text(item, "author/name"),
        "terms": _attribute_values(item, "category", "term"),
        "media_urls": _attribute_values(item, "media:content", "url"),
    }


def with_load_metadata(response: dict, entry: dict, position: int) -> dict:
    metadata = {
        "feed_pos": position,
        "unique_id": article_key(entry["title"], response["source"]),
        "load_date_time": response["fetched_at"],
        "load_date": local_date(response["fetched_at"]),
    }
    return response | entry | metadata


def connected_components(edges: list[tuple]) -> dict:
    """Map each node to its connected component, computed by merging sets."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return components


def story_versions(entries: list[dict]) -> list[dict]:
    edges, first_key_by_id = [], {}
    for entry in entries:
        key, link = article_key(entry["title"], entry["source"]), urlsplit(
            entry["link"] or ""
        )
        edges.append((key, key))
        is_valid = {
            "id": entry["id"] not in (None, "", "0"),
            "link": link.path not in ("", "/") or link.query or link.fragment,
        }
        for name in filter(is_valid.get, is_valid):
            edges.append(
                (
                    key,
                    first_key_by_id.setdefault(
                        (entry["source"], name, entry[name]), key
                    ),
                )
            )
    return [
        {"unique_id": key, "story_id": min(component), "versions": len(component)}
        for key, component in connected_components(edges).items()
    ]


def field_drift(entries: list[dict]) -> list[dict]:
    def get_leaf_paths(value, path: str) -> set[str]:
        if isinstance(value, dict):
            return set().union(
                *[
                    get_leaf_paths(child, f"{path}.{name}")
                    for name, child in value.items()
                ]
            )
        return set() if value is None else {path}

    fetch_times = defaultdict(list)
    entry_counts = defaultdict(int)
    for entry in first_row_per_key(entries, ("poll_id", "feed_pos")):
        try:
            extras = json.loads(entry["extras"] or "", parse_constant=int)
        except ValueError:
            extras = None
        entry_counts[entry["source"]] += 1
        non_null_fields = {name for name in TEXT_FIELDS if entry[name] is not None}
        for name in non_null_fields | get_leaf_paths(extras, "extras") - {"extras"}:
            fetch_times[entry["source"], name].append(entry["fetched_at"])
    return [
        {
            "source": source,
            "field": name,
            "entries": len(timestamps),
            "share": len(timestamps) / entry_counts[source],
            "first_seen": min(timestamps),
            "last_seen": max(timestamps),
        }
        for (source, name), timestamps in fetch_times.items()
    ]
