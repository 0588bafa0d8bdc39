"""Parse RSS 2.0 and Atom 1.0 documents into rows in the JVM, using ``from_xml``.

Elements are matched by literal name, including the prefix, because feeds use inconsistent
namespace URIs. Every element is declared as an array because feeds can repeat them; scalar fields
take the first occurrence.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from feedlake.functions.xml_text import (
    FILLER,
    PROLOG,
    has_stray_cdata_end,
    unmarked,
    with_entities_resolved,
    with_exact_names,
)
from feedlake.schemas import MEDIA, STRING, TAG, build_schema

NO_ANSWER = "no_answer"
HTTP_ERROR = "http_error"
RSS = "rss"
ATOM = "atom"
CORRUPT = "corrupt"

FIRST_ERROR_STATUS = 400

# Optional elements without a dedicated column. Their text or URL is stored in the ``extras`` JSON
# object. A load can optionally retain all other fields too; see :mod:`entry_fields`.
EXTRA_TEXT_ELEMENTS = (
    "updated",
    "rights",
    "comments",
    "slash:comments",
    "media:credit",
)
EXTRA_URL_ELEMENTS = ("enclosure", "media:thumbnail")

XML_SPACE = " \t\r\n"


def _element_array_type(
    *attributes: str, children: Mapping[str, DataType] | None = None
) -> ArrayType:
    return ArrayType(
        build_schema(*[f"_{name}" for name in attributes], **(children or {}))
    )


_STRING_ARRAY = ArrayType(STRING)

_COMMON_ELEMENTS = {
    "media:content": _element_array_type(*MEDIA.names),
    **dict.fromkeys(EXTRA_TEXT_ELEMENTS, _STRING_ARRAY),
    **dict.fromkeys(EXTRA_URL_ELEMENTS, _element_array_type("url")),
}

_RSS_ITEM = {
    "title": _STRING_ARRAY,
    "link": _STRING_ARRAY,
    "guid": _STRING_ARRAY,
    "description": _STRING_ARRAY,
    "content:encoded": _STRING_ARRAY,
    "pubDate": _STRING_ARRAY,
    "author": _STRING_ARRAY,
    "dc:creator": _STRING_ARRAY,
    "category": _element_array_type("domain", children={"_VALUE": _STRING_ARRAY}),
    **_COMMON_ELEMENTS,
}

_ATOM_ENTRY = {
    "title": _STRING_ARRAY,
    "link": _element_array_type("rel", "href"),
    "id": _STRING_ARRAY,
    "summary": _STRING_ARRAY,
    "content": _STRING_ARRAY,
    "published": _STRING_ARRAY,
    "author": _element_array_type(children={"name": _STRING_ARRAY}),
    "category": _element_array_type(*TAG.names),
    **_COMMON_ELEMENTS,
}

_RSS_CHANNEL = {"item": _element_array_type(children=_RSS_ITEM)}

# The corrupt record column must come last, or from_xml misaligns the other fields.
_DOCUMENT = build_schema(
    rss=_element_array_type(
        children={"channel": _element_array_type(children=_RSS_CHANNEL)}
    ),
    feed=_element_array_type(
        children={"entry": _element_array_type(children=_ATOM_ENTRY)}
    ),
    _malformed=STRING,
)

_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_malformed",
    "ignoreSurroundingSpaces": "false",
}


def is_http_success(status: Column) -> Column:
    """Return whether an HTTP request received a non-error response. Never null."""
    return status.isNotNull() & (status < FIRST_ERROR_STATUS)


def decode_body(body: Column) -> Column:
    """Decode as UTF-8, replacing invalid bytes with U+FFFD; strip a leading BOM and whitespace."""
    text = F.make_valid_utf8(body.cast("string"))
    prefix = F.regexp_extract(text, r"^\uFEFF?\s*", 0)
    return F.substr(text, F.length(prefix) + 1)


def root_element_name(text: Column) -> Column:
    """Return the root element's name, or an empty string if the text does not start as XML."""
    return F.regexp_extract(text, PROLOG + r"<([^\s/>]++)", 1)


def parse_documents(responses_df: DataFrame) -> DataFrame:
    """Add each response's ``outcome`` and, for valid feeds, an array of ``entries``.

    The outcome is ``no_answer``, ``http_error``, ``rss``, ``atom`` or ``corrupt``. Malformed
    documents never fail the job and are not repaired.
    """
    text = F.col("_text")
    root = F.col("_root")
    tree = F.col("_tree")
    status = F.col("status")
    outcome = F.col("outcome")
    return (
        responses_df.withColumn(
            "_text", F.when(is_http_success(status), decode_body(F.col("body")))
        )
        .withColumns({"_root": root_element_name(text), "_tree": _parse_xml(text)})
        .withColumn(
            "outcome",
            F.when(status.isNull(), NO_ANSWER)
            .when(~is_http_success(status), HTTP_ERROR)
            .when((root == "rss") & _has_single_root("rss", text, tree), RSS)
            .when((root == "feed") & _has_single_root("feed", text, tree), ATOM)
            .otherwise(CORRUPT),
        )
        .withColumn(
            "entries",
            F.when(outcome == RSS, _extract_rss_entries(tree)).when(
                outcome == ATOM, _extract_atom_entries(tree)
            ),
        )
        .drop("_text", "_root", "_tree")
    )


def explode_entries(documents_df: DataFrame) -> DataFrame:
    """Explode parsed documents into one row per entry, with the same schema for RSS and Atom."""
    # With an inner explode, the optimizer would reparse each document just to check for entries.
    entries = F.inline_outer("entries")
    entries_df = documents_df.select(
        "response_id", "poll_id", "source", "fetched_at", entries
    )
    return entries_df.filter(F.col("feed_pos").isNotNull())


def read_entries(responses_df: DataFrame, root: str | None = None) -> DataFrame:
    """Return the entries of valid documents, optionally filtered by root (``rss`` or ``feed``)."""
    if root is not None:
        responses_df = responses_df.filter(
            root_element_name(decode_body(F.col("body"))) == root
        )
    return explode_entries(parse_documents(responses_df))


def _parse_xml(text: Column) -> Column:
    text = with_exact_names(with_entities_resolved(text), mixed_case="pubDate")
    # from_xml stops after the root element, so wrap the document to validate trailing content too.
    wrapped = F.concat(
        F.regexp_replace(text, PROLOG, "$0<document>"), F.lit("</document>")
    )
    return F.from_xml(wrapped, _DOCUMENT, _XML_OPTIONS)


def _has_single_root(name: str, text: Column, tree: Column) -> Column:
    """Return whether a document starting with element ``name`` is well-formed and ends with it."""
    ends_with_root = text.rlike(rf"(?s)</{name}\s*+>{FILLER}\z")
    is_self_closing = text.rlike(rf"{PROLOG}<[^<]*/>{FILLER}\z")
    is_well_formed = tree["_malformed"].isNull() & ~has_stray_cdata_end(text)
    return (
        is_well_formed & (F.size(tree[name]) == 1) & (ends_with_root | is_self_closing)
    )


def _extract_rss_entries(tree: Column) -> Column:
    def parse_entry(item: Column, position: Column) -> Column:
        return _build_entry(
            item,
            position,
            title=_first_text(item["title"]),
            link=_first_text(item["link"]),
            id=_first_text(item["guid"]),
            summary=_first_text(
                F.coalesce(item["description"], item["content:encoded"])
            ),
            published=_first_text(item["pubDate"]),
            author=_first_text(F.coalesce(item["author"], item["dc:creator"])),
            tags=F.transform(item["category"], parse_tag),
        )

    def parse_tag(category: Column) -> Column:
        # XML comments split an element's text into multiple values.
        term = F.array_join(category["_VALUE"], "")
        return _build_tag(term, category["_domain"], F.lit(None).cast(STRING))

    return F.transform(
        _flatten_arrays(F.get(tree["rss"], 0)["channel"]["item"]), parse_entry
    )


def _extract_atom_entries(tree: Column) -> Column:
    def parse_entry(item: Column, position: Column) -> Column:
        return _build_entry(
            item,
            position,
            title=_first_text(item["title"]),
            link=_first_text(F.filter(item["link"], is_alternate)["_href"]),
            id=_first_text(item["id"]),
            summary=_first_text(F.coalesce(item["summary"], item["content"])),
            published=_first_text(item["published"]),
            author=_first_text(_flatten_arrays(item["author"]["name"])),
            tags=F.transform(item["category"], parse_tag),
        )

    def is_alternate(link: Column) -> Column:
        return link["_rel"].isNull() | (_clean_text(link["_rel"]) == "alternate")

    def parse_tag(category: Column) -> Column:
        return _build_tag(category["_term"], category["_scheme"], category["_label"])

    return F.transform(_flatten_arrays(tree["feed"]["entry"]), parse_entry)


def _build_entry(item: Column, position: Column, **fields: Column) -> Column:
    """Build an entry struct from format-specific ``fields`` and those common to RSS and Atom."""
    extras = {name: _first_text(item[name]) for name in EXTRA_TEXT_ELEMENTS}
    extras |= {name: _first_text(item[name]["_url"]) for name in EXTRA_URL_ELEMENTS}
    return _named_struct(
        feed_pos=position.cast("long"),
        **fields,
        media_content=F.transform(item["media:content"], _build_media),
        extras=F.to_json(_named_struct(**extras), {"ignoreNullFields": "true"}),
    )


def _build_tag(term: Column, scheme: Column, label: Column) -> Column:
    return _named_struct(
        term=_trim_to_null(term), scheme=_clean_text(scheme), label=_clean_text(label)
    )


def _build_media(content: Column) -> Column:
    attributes = {
        name: _clean_text(content[f"_{name}"]) for name in MEDIA.names if name != "url"
    }
    return _named_struct(url=_trim_to_null(content["_url"]), **attributes)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _flatten_arrays(arrays: Column) -> Column:
    return F.coalesce(F.flatten(F.array_compact(arrays)), F.array())


def _first_text(texts: Column) -> Column:
    return _clean_text(F.get(texts, 0))


def _trim_to_null(text: Column) -> Column:
    return F.when(_clean_text(text) != "", _clean_text(text))


def _clean_text(text: Column) -> Column:
    return F.btrim(unmarked(text), F.lit(XML_SPACE))
