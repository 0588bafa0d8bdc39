"""Small tables with ties, nulls, duplicates and boundary values, skewed towards one source.

All content is synthetic, including the malformed documents and literals.
"""

from __future__ import annotations

from datetime import timedelta
from random import Random
from xml.sax.saxutils import escape, quoteattr

from tests.brute_force import article_key, local_date
from tests.support import utc

# Title "ab" from "c" and title "a" from "bc" share a key. The rest are directory name edge cases.
SOURCES = ["alpha"] * 4 + [
    "Alpha",
    "c",
    "bc",
    "007",
    "a/b=c%20 +d",
    "हिन्दी",
    "",
    "unlisted",
]

TITLES = [
    *["Live updates"] * 6,
    *[None, "", " ", "nan", "a", "ab", "Strong growth"],
    *[" strong \t GROWTH\n", "strong\u00a0growth"],
    *[
        "Café profit",
        "Cafe\u0301 profit",
        "₹ बजट",
        "\uff5e wave",
        "😀 wave",
        "A & B <i>fall</i>",
    ],
]

SUMMARIES = [
    *[
        None,
        "",
        " ",
        "nan",
        '<a href="x">gain</a>',
        '<A HREF="x">loss</A>',
        "gain loss",
    ],
    *["Weak, weak; strong!", "gains regain profit_loss fall2fall", "ÉTÉ growthé", "up"],
    "filler " * 9000 + "slump",
]

LINKS = [
    None,
    "",
    "https://site.example",
    "https://site.example/",
    "https://site.example?p=1",
]
IDS = [None, "", "0", "00", "live", "live", "live", "https://site.example/1"]
AUTHORS = [
    None,
    "",
    " ",
    "nan",
    "News Desk",
    " news desk ",
    "\u00a0News Desk",
    *"ABCDEFGHIJKL",
]
TERMS = [
    None,
    "",
    " ",
    "Sport",
    " sport ",
    "Women's",
    'Say "hi"',
    "A\\B",
    "Two\nLines",
    "None",
]
TERMS += ["Town\u00a0Hall", "Markets", "😀", "\uff5e", "'term': 'Quiz'"]
LABELS = [
    "positive",
    "negative",
    "negative",
    "neutral",
    "Positive",
    " negative ",
    "unsure",
    None,
]

PUBLISHED = [
    *[
        "Mon, 15 Jan 2024 10:00:00 +0530",
        "Monday, 15 Jan 24 18:30 GMT",
        "5 jan 2024 23:59:59 ist",
    ],
    *[
        "Fri, 5 Jan 2024 10:00:00 -05:30",
        " 29 Feb 2024 00:00 ",
        "10 Mar 2024 02:30:00 z",
    ],
    *[
        "03 Nov 24 01:30:00 utc",
        "Thu, 01 Jan 1970 00:00:00 +0000",
        "1 Jan 99 10:00 -0030",
    ],
    *[
        "2024-01-15T18:29:59.999999Z",
        "2024-01-15t04:30:00.1z",
        "2024-03-10 02:30:00",
        "2024-01-15",
    ],
    *[
        "2024-01-15T10:00:00-08:00",
        "1969-12-31T18:29:59Z",
        "2024-01-15 10:00:00.25",
        "1943-06-01",
    ],
    *[
        None,
        "",
        "nan",
        "soon",
        "2024",
        "10:00:00",
        "31 Feb 2024 10:00:00 GMT",
        "2023-02-29",
    ],
    *[
        "15 Jan 2024 24:00:00",
        "15 Jan 2024 10:00:60",
        "15 Jan 2024 10:00 EST",
        "15 Foo 2024 10:00",
    ],
    *["15 January 2024 10:00", "15  Jan 2024 10:00", "2024-01-15T10:00"],
    *["2024-01-15\n", "2024-1-5"],
    *[
        "2024-01-15T10:00:00+0530",
        "2024-01-15T10:00:00.1234567Z",
        "2024-01-15T24:00:00Z",
    ],
    *[
        "2024-01-15T10:00:60Z",
        "15 Jan 2024 10:00 +2500",
        "15 Jan 2024 10:00 +0575",
        "0000-01-01",
    ],
]

EXTRAS = [
    *[
        None,
        "",
        "{}",
        "[1]",
        "null",
        '"text"',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": NaN}',
        "{'a': 1}",
    ],
    *[
        '{"a": null, "A": false, "e": {}}',
        '{"a": {"b": {"c": [], "d": null}}, "a.b": {"c": 0}}',
    ],
    *['{"a": {"b": 1}, "a": 2}', '{"": {"": ""}, "é\\n": [{"x": 1}]}'],
]

MALFORMED_LITERALS = [
    *[
        None,
        "nan",
        "",
        "[]",
        " [] ",
        "[{}]",
        "General, Local",
        "{'term': 'x'}",
        "({'term': 'x'},)",
    ],
    *[
        "[{'term': 'cut",
        "[{'term': 'x'}",
        "[{'term': 'x'}] junk",
        "[{'term': 'x'},]",
        "No Tag",
    ],
    *[
        "[{'term': 'x', }]",
        "[{'term': 'x' 'y'}]",
        "[{'term': 'x''scheme': None}]",
        "[{}{}]",
    ],
    *[
        "['x', None, 3, [{'term': 'inner'}], {'label': 'l'}, {'term': 5}, {'term': u'y'}]"
    ],
    *[
        "[{'term': 'a', 'term': 'b'}, {'label': None, 'term': \"it's\"}]",
        '[{"term": null}]',
    ],
    *["[{'term': b'x', 1: 2, 'url': {'url': 'u'}}]"],
    *["[{'term': '\\x41\\u20b9\\101\\q\\N{BULLET}'}]"],
    *[
        "[__import__('os').getcwd()]",
        "[{[]: 1}]",
        "[" * 500,
        "[{'term': 'raw\nbreak'}]",
    ],
]

MALFORMED_BODIES = [
    *[
        None,
        b"",
        b"<html><body>Hello</body></html>",
        b"<rssx/>",
        b"<RSS/>",
        b"<rss/><br/>",
    ],
    *[
        b"<rss></rss>junk",
        b"<feed></feed><feed></feed>",
        b"<rss></rss><!-- open",
        b"junk<rss/>",
    ],
    *[
        b"<rss><channel>\x01</channel></rss>",
        b"<rss></rss><script>x</script>",
        b"\xff\xfe<rss/>",
    ],
]

EMPTY_FEED_BODIES = [
    *[
        b"<rss/>",
        b"<feed a='>'/> <!-- end -->",
        b"<rss><channel/></rss>",
        b"<rss><item/></rss>",
    ],
    b"<?xml version='1.0'?><!-- <feed> --><?style a?>\n<!DOCTYPE rss><rss></rss ><?done?>\n",
]

# Elements that differ from a standard one only by case, plus elements that are not in any schema.
EDGE_CASE_ELEMENTS = [
    *[
        "<Title>wrong</Title>",
        "<pubdate>wrong</pubdate>",
        "<PubDate>wrong</PubDate>",
        "<ID>1</ID>",
    ],
    *[
        '<link HREF="wrong"/>',
        '<category Term="wrong"/>',
        "<DC:creator>wrong</DC:creator>",
    ],
    *['<media:content URL="wrong"><_url>wrong</_url></media:content>', "<Author/>"],
    '<m:group xmlns:m="urn:m" n=" 1 ">beside<m:title>a</m:title><m:title/></m:group>',
    "<summary><![CDATA[<Title A='&firm;'>]]></summary>",
]

DOCTYPE_WITH_ENTITIES = """<!DOCTYPE any [
<!-- <!ENTITY firm "commented out"> --><!ENTITY name "Acme's ]>">
<!ENTITY firm '&name; &amp; "Sons" &#38;#60;'><!ENTITY firm "declared again">
<!ENTITY fields "<title>&firm;</title><category term='&firm;'/>">]>"""


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    weights = {
        "gain": (900, 0, 0),
        "loss": (0, 900, 0),
        "filler": (500, 0, 0),
        "up": (5, 0, 5),
    }
    weights |= {
        "": (0, 7, 0),
        "Weak": (0, 7, 0),
        "été": (0, 7, 0),
        "slump": (-(2**31), 0, 1),
    }
    return {
        "feed_registry": [
            {"source": source, "url": f"https://feeds.example/{index}"}
            for index, source in enumerate(sorted({*SOURCES, "silent"} - {"unlisted"}))
        ],
        "feed_responses": [
            _random_response(rng, response_id) for response_id in range(260)
        ],
        "feed_entries": _with_duplicates(
            rng, [e for n in range(90) for e in _random_poll(rng, n)]
        ),
        "bronze_rows": _with_duplicates(
            rng, [_random_bronze_row(rng, n) for n in range(300)]
        ),
        "news_data": _with_duplicates(rng, [_random_news_row(rng) for _ in range(900)]),
        "sentiment_labels": [
            {
                "label_id": n - 5,
                "passage": rng.choice(SUMMARIES),
                "label": rng.choice(LABELS),
            }
            for n in range(80)
        ],
        "tone_weights": [
            dict(
                zip(
                    ("token", "w_positive", "w_negative", "w_neutral"), (token, *values)
                )
            )
            for token, values in weights.items()
        ],
        "untidy_responses": [
            _random_response(rng, response_id) for response_id in range(150)
        ],
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: Random, start, half_days: int):
    """Return a random timestamp, usually within a microsecond of a time boundary the jobs use."""
    return start + timedelta(
        hours=12 * rng.randrange(half_days),
        minutes=rng.choice([0, 0, 0, 30, 59, 390]),
        microseconds=rng.choice([0, 0, 1, -1]),
    )


def _random_fields(rng: Random) -> dict:
    article_link = f"https://site.example/{rng.randrange(99)}"
    return {
        "title": rng.choice([rng.choice(TITLES), f"Story {rng.randrange(40)} gain"]),
        "link": rng.choice([rng.choice(LINKS), article_link]),
        "id": rng.choice([rng.choice(IDS), str(rng.randrange(99))]),
        "summary": rng.choice(SUMMARIES),
        "published": rng.choice(PUBLISHED),
        "author": rng.choice(AUTHORS),
    }


def _random_tags(rng: Random) -> list[dict]:
    count = rng.choice([0, 1, 2, 3, 12])
    return [
        {"term": rng.choice(TERMS), "scheme": None, "label": "x"} for _ in range(count)
    ]


def _random_media(rng: Random) -> list[dict]:
    urls = rng.sample([None, "", " https://site.example/a.jpg "], rng.randrange(3))
    return [{"url": url, "medium": "image"} for url in urls]


def _random_poll(rng: Random, poll_id: int) -> list[dict]:
    source = rng.choice(SOURCES)
    fetched_at = _random_timestamp(rng, utc(2024, 2, 9), 6)
    return [
        {
            **_random_fields(rng),
            "poll_id": poll_id,
            "feed_pos": position,
            "source": rng.choice([source] * 9 + [rng.choice(SOURCES)]),
            "fetched_at": rng.choice(
                [fetched_at] * 4 + [_random_timestamp(rng, fetched_at, 3)]
            ),
            "tags": rng.choice([None, _random_tags(rng), [None, *_random_tags(rng)]]),
            "media_content": rng.choice([None, _random_media(rng)]),
            "title_detail": rng.choice([None, {"type": "text/plain"}]),
            "author_detail": rng.choice([None, {"name": "Desk"}]),
            "extras": rng.choice(EXTRAS),
        }
        for position in range(rng.randrange(1, 14))
    ]


def _random_bronze_row(rng: Random, row_index: int) -> dict:
    fields = _random_fields(rng)
    source = rng.choice(SOURCES)
    loaded_at = utc(2024, 2, 2) + timedelta(minutes=10 * row_index)
    invalid_dates = ["31-02_2024", "2024-02-02", "2-2_2024", ""]
    return {
        **fields,
        "unique_id": article_key(fields["title"], source),
        "source": source,
        "tags": rng.choice([repr(_random_tags(rng)), rng.choice(MALFORMED_LITERALS)]),
        "media_content": rng.choice(
            [repr(_random_media(rng))] * 3 + [rng.choice(MALFORMED_LITERALS)]
        ),
        "load_date_time": loaded_at,
        "load_date": rng.choice(
            [f"{local_date(loaded_at):%d-%m_%Y}"] * 20 + invalid_dates
        ),
    }


def _random_news_row(rng: Random) -> dict:
    fields = _random_fields(rng)
    source = rng.choice(SOURCES)
    loaded_at = _random_timestamp(
        rng, rng.choice([utc(2023, 12, 30, 18), utc(2024, 1, 22, 18)]), 15
    )
    ingestion_lag = timedelta(
        seconds=rng.choice([0, 0.5, -0.5, 65535, 65536, 700_000, -200_000])
    )
    published_at = rng.choice(
        [loaded_at - ingestion_lag] * 12 + [None, utc(1970, 1, 1)]
    )
    return {
        **fields,
        "unique_id": rng.choice(
            [article_key(fields["title"], source)] * 12 + [None, "", "z "]
        ),
        "source": source,
        "pub_date": published_at,
        "pubdate": rng.choice([local_date(published_at)] * 20 + [None]),
        "load_date_time": loaded_at,
        "load_date": local_date(loaded_at),
        "term1": rng.choice(TERMS),
        "term2": rng.choice(TERMS),
        "sentiment": rng.choice(LABELS),
        "score": rng.choice([None, 0.0, 0.5, 0.5, 1.0]),
    }


def _random_response(rng: Random, response_id: int) -> dict:
    document = _random_document(rng)
    bodies = [
        *[document] * 6,
        b"\xef\xbb\xbf\n " + document,
        document[: rng.randrange(len(document))],
        document.replace(
            b"</title>", rng.choice([b"&nbsp;", b"R&D", b"\x92"]) + b"</title>"
        ),
        rng.choice(MALFORMED_BODIES),
        rng.choice(EMPTY_FEED_BODIES),
    ]
    return {
        "response_id": response_id,
        "poll_id": rng.randrange(14),
        "source": rng.choice(SOURCES),
        "url": "https://feeds.example/old",
        "fetched_at": _random_timestamp(rng, utc(2024, 2, 10), 4),
        "elapsed_ms": rng.choice([None, 0, 120, 2_000_000_000]),
        "status": rng.choice([200, 200, 200, 304, 399, 400, 503, None, None]),
        "body": rng.choice(bodies),
    }


def _random_document(rng: Random) -> bytes:
    def render_element(name: str, text: str | None, attributes: str = "") -> str:
        if text is None:
            return ""
        head, tail = escape(text[:2]), text[2:]
        variants = [
            escape(text),
            f"\n <![CDATA[{text}]]> ",
            f"{head}<!--x--><![CDATA[{tail}]]>",
        ]
        return f"<{name}{attributes}>{rng.choice(variants)}</{name}>"

    def render_attr(name: str, value: str | None) -> str:
        return "" if value is None else f" {name}={quoteattr(value)}"

    def build_rss_elements(fields: dict, alt_fields: dict) -> list[str]:
        return [
            render_element("title", fields["title"]),
            render_element("link", fields["link"]),
            render_element("guid", fields["id"], ' isPermaLink="false"'),
            render_element("description", fields["summary"]),
            render_element("content:encoded", alt_fields["title"]),
            render_element("pubDate", fields["published"]),
            render_element("author", rng.choice([None, fields["author"]])),
            render_element("dc:creator", fields["author"]),
            render_element("dc:creator", alt_fields["author"]),
            '<atom:link href="https://site.example/self"/>',
            *[
                render_element("category", tag["term"], ' domain="d"')
                for tag in _random_tags(rng)
            ],
        ]

    def build_atom_elements(fields: dict, alt_fields: dict) -> list[str]:
        relations = rng.choices([None, "alternate", " alternate ", "self", ""], k=2)
        return [
            render_element("title", fields["title"], ' type="html"'),
            *[
                f"<link{render_attr('rel', relation)}{render_attr('href', entry['link'])}/>"
                for relation, entry in zip(relations, (fields, alt_fields))
            ],
            render_element("id", fields["id"]),
            render_element("summary", fields["summary"]),
            render_element("content", alt_fields["title"]),
            render_element("published", fields["published"]),
            render_element("updated", alt_fields["published"]),
            *[
                f"<author>{render_element('name', entry['author'])}</author>"
                for entry in (fields, alt_fields)
            ],
            "<source><title>Elsewhere</title><id>urn:elsewhere</id></source>",
            *[
                f"<category{render_attr('term', tag['term'])}/>"
                for tag in _random_tags(rng)
            ],
        ]

    def render_entries(name: str, build_elements) -> str:
        entries = []
        for _ in range(rng.randrange(6)):
            elements = build_elements(_random_fields(rng), _random_fields(rng)) + [
                f"<media:content{render_attr('url', media['url'])}><title>x</title></media:content>"
                for media in _random_media(rng)
            ]
            elements += rng.sample(EDGE_CASE_ELEMENTS, 2) + ["&fields;"] * bool(doctype)
            rng.shuffle(elements)
            entries.append(f"<{name}>{rng.choice(['', '\n']).join(elements)}</{name}>")
        return "".join(entries) + rng.choice(["", f"<{name.title()}/>", f"<{name}/>"])

    doctype = rng.choice(["", "", "", "", DOCTYPE_WITH_ENTITIES])
    if rng.random() < 0.6:
        root = f"<rss><channel><title>Feed</title>{render_entries('item', build_rss_elements)}</channel></rss>"
    else:
        root = f'<feed xmlns="urn:any"><title>Feed</title>{render_entries("entry", build_atom_elements)}</feed>'
    return f'<?xml version="1.0" encoding="UTF-8"?>\n{doctype}{root}'.encode()
