"""Build chat transcripts from email and forum messages by matching quoted text.

Archives often lack reply headers, but a reply quotes its parent after ``>`` markers. Quoted passages
are normalised, hashed and joined to the message they originated in. These links put messages in
reply order, and the now redundant quotes are dropped. Everything runs in the JVM.

Messages have the columns ``(forum, message_id, sent, role, text)``. Quotes are matched within a
``forum``, and ``sent`` can be any column that orders its messages chronologically.
"""

from __future__ import annotations

import re
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.operators.bloom import apply_bloom_filter
from feedlake.operators.totals import with_group_aggregates
from feedlake.session import cut_lineage

MESSAGE_COLUMNS = ("forum", "message_id", "sent", "role")

# Matches an attribution line before a quote, such as "On Monday, Sam wrote:".
ATTRIBUTION_PATTERN = r"(?md)^(?=[^:\n]*+:).*\b(?:wrote|writes):[ \t]*\n(?=\s*>)"
QUOTE_PREFIX_PATTERN = r"^[ \t>]*>[ ]?"
QUOTED_LINE_PATTERN = r"(?md)^[ \t]*+>.*+"
FIRST_LEVEL_QUOTE_PATTERN = r"(?md)^[ \t]*+>[ \t]*+(?!>)(.*+)"
SENTENCE_END_PATTERN = r"[.!?]\s"

# Listing the characters explicitly enables a table lookup, twice as fast as predefined classes.
IGNORED_CHARS_PATTERN = (
    "[" + re.escape(string.punctuation + string.whitespace + "\u00a0") + "]"
)

# Shorter sentences are too ambiguous to identify the source of a quote.
MIN_SENTENCE_LENGTH = 20


def parse_messages(messages: DataFrame) -> DataFrame:
    """Extract each message's unquoted ``text`` and hash quote levels 0 and 1 into ``wholes``.

    Level 0 is the author's text, level 1 is what they quote, and level 2 is a nested quote. Hashes
    ignore case, whitespace and punctuation, so a quote still matches after its lines are rewrapped.
    Quoted history at deeper levels is not hashed here.

    Null text is treated as empty. Rows that match on all five columns get the same ``key`` and count
    as one message downstream. Other columns are ignored. No shuffle is required.
    """
    unquoted_text = _clean_whitespace(F.regexp_replace("body", QUOTED_LINE_PATTERN, ""))
    quoted_text = F.array_join(
        F.regexp_extract_all("body", F.lit(FIRST_LEVEL_QUOTE_PATTERN)), "\n"
    )
    level_hashes = F.filter(
        F.transform(
            F.array(_normalise_passage(F.col("text")), _normalise_passage(quoted_text)),
            _hash_passage,
        ),
        lambda entry: (entry["length"] > 0)
        | ((entry["level"] == 1) & F.col("body").rlike(QUOTED_LINE_PATTERN)),
    )
    parsed_df = (
        _prepare_messages(messages)
        .withColumn("text", unquoted_text)
        .withColumn("wholes", level_hashes)
    )
    return cut_lineage(parsed_df.drop("body"))


def link_replies(messages: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return each reply's ``key``, its ``parent`` and the quote ``level`` that matched.

    A passage is attributed to the first message in the forum to contain it unquoted, ordered by
    ``sent`` and then id, nulls first. If a reply's first-level quote matches an entire earlier
    message, that message is the parent. Otherwise the parent is the earlier message matched at the
    shallowest level, with ties going to the most quoted, then the latest. If the parent is missing
    from the archive, a nested quote therefore links the reply to its grandparent. A null ``forum``
    is treated as its own forum.

    Full quotes are resolved using the hashes in ``parsed_df``. Only the remaining replies are
    reread from ``messages`` and matched by paragraph and sentence at every level.
    """
    quotes = _with_quote_sources(_explode_passages(parsed_df, F.col("wholes")))
    replies = cut_lineage(
        quotes.selectExpr("moment.key", "source.key AS parent", "level", "moment")
    )
    full_matches = replies.filter("parent IS NOT NULL")
    unmatched_df = replies.filter("parent IS NULL")
    unmatched_count = unmatched_df.count()
    if not unmatched_count:
        return full_matches

    messages = messages.select(*MESSAGE_COLUMNS, "text")
    unmatched_keys = unmatched_df.select("moment.*")
    candidates = apply_bloom_filter(
        messages, unmatched_keys, ["sent", "message_id"], unmatched_count
    )
    partial_matches = _link_replies_by_passage(
        _prepare_messages(candidates), parsed_df
    ).join(unmatched_keys, "key", "semi")
    return full_matches.unionByName(cut_lineage(partial_matches))


def build_conversations(messages: DataFrame, max_turns: int = 64) -> DataFrame:
    """Build reply-ordered conversations without quotes, as ``turns`` and a ChatML string ``chat``.

    The first reply to a message continues its conversation. Each later reply starts a new one, with
    the parent prepended as context. A message with no matched quote also starts one, so every
    message appears, even if it has no unquoted text. ``conversation_id`` is the id of the starting
    message. Conversations over ``max_turns`` messages continue in rows with a higher ``part``.

    A null role is rendered as ``user``. Empty input returns no rows. See :func:`parse_messages` and
    :func:`link_replies` for how other nulls, duplicates and ties are handled.
    """
    parsed_df = parse_messages(messages)
    replies = link_replies(messages, parsed_df)
    replies = with_group_aggregates(replies, ["parent"], "key", first=F.min("moment"))
    replies = cut_lineage(
        replies.selectExpr(
            "key", "parent", "moment.message_id", "moment = first AS continues"
        )
    )

    message_texts = parsed_df.drop("sent", "wholes").dropDuplicates(["key"])
    message_ids = parsed_df.select("key", "message_id").distinct()
    positions = _compute_chain_positions(
        message_ids, replies.filter("continues").select("key", "parent")
    )
    context_turns = replies.filter("NOT continues").selectExpr(
        "parent AS key", "key AS head", "message_id AS conversation_id", "-1L AS turn"
    )
    turns = positions.unionByName(context_turns).join(message_texts, "key")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", "message_id", "role", "text"))
    )
    part = F.floor(F.greatest("turn", F.lit(0)) / max_turns).alias("part")
    return (
        turns.groupBy("forum", "head", "conversation_id", part)
        .agg(
            F.transform(sorted_turns, lambda turn: turn.dropFields("turn")).alias(
                "turns"
            )
        )
        .select(
            "forum",
            "conversation_id",
            "part",
            F.size("turns").alias("n_turns"),
            "turns",
            F.array_join(F.transform("turns", _format_chatml_turn), "\n").alias("chat"),
        )
    )


def _prepare_messages(messages: DataFrame) -> DataFrame:
    """Derive each message's ``key`` and a ``body`` with LF line endings and no attribution lines."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    text = F.when(
        text.contains("\r"), F.regexp_replace(text, r"\r\n?", "\n")
    ).otherwise(text)
    key = F.unhex(F.md5(F.to_json(F.struct(*MESSAGE_COLUMNS, "text")))).alias("key")
    return messages.select(
        key,
        *MESSAGE_COLUMNS,
        F.regexp_replace(text, ATTRIBUTION_PATTERN, "").alias("body"),
    )


def _explode_passages(messages: DataFrame, passage_hashes: Column) -> DataFrame:
    """Return one row per passage, with a forum-scoped hash and its message's sort key ``moment``."""
    sort_key = F.struct("sent", "message_id", "key").alias("moment")
    passages = messages.select("forum", sort_key, F.inline(passage_hashes))
    return passages.withColumn("digest", F.xxhash64("forum", "digest"))


def _with_quote_sources(passages: DataFrame) -> DataFrame:
    """Return quoted ``passages`` with the original message as ``source``, or null if not earlier."""
    first_occurrence = F.min(F.when(F.col("level") == 0, F.col("moment")))
    distinct_passages = passages.drop("forum").distinct()
    quotes = with_group_aggregates(
        distinct_passages, ["digest", "length"], "moment", source=first_occurrence
    )
    earlier_source = F.when(F.col("source") < F.col("moment"), F.col("source"))
    return quotes.filter("level > 0").withColumn("source", earlier_source)


def _link_replies_by_passage(replies: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Select a parent for each of the keyed ``replies`` by matching the passages it quotes.

    Bloom filters avoid hashing unrelated forums and shuffling passages that are not quoted.
    """
    lines = F.transform(F.split("body", "\n"), _parse_quoted_line)
    levels = F.transform(
        F.array_remove(F.array_distinct("lines.level"), 0), _extract_quote_text
    )
    quotes = cut_lineage(
        _explode_passages(
            replies.withColumn("lines", lines), _hash_all_passages(levels)
        )
    )
    quote_count = quotes.count()
    unquoted_level = F.array(F.struct(F.lit(0).alias("level"), "text"))
    sources = _explode_passages(
        apply_bloom_filter(parsed_df, quotes, ["forum"], quote_count),
        _hash_all_passages(unquoted_level),
    )
    matches = (
        _with_quote_sources(
            quotes.union(apply_bloom_filter(sources, quotes, ["digest"], quote_count))
        )
        .filter("source IS NOT NULL")
        .groupBy("moment", "source", "level")
        .agg(F.sum("length").alias("length"))
    )
    best_match = F.max(F.struct(-F.col("level"), "length", "source", "level")).alias(
        "best"
    )
    return (
        matches.groupBy("moment")
        .agg(best_match)
        .select(
            "moment.key",
            F.col("best.source.key").alias("parent"),
            "best.level",
            "moment",
        )
    )


def _parse_quoted_line(line: Column) -> Column:
    level = F.regexp_count(F.regexp_extract(line, QUOTE_PREFIX_PATTERN, 0), F.lit(">"))
    return F.struct(
        level.alias("level"),
        F.regexp_replace(line, QUOTE_PREFIX_PATTERN, "").alias("text"),
    )


def _extract_quote_text(level: Column) -> Column:
    """Concatenate the ``lines`` at one quote level. Lines at other levels become paragraph breaks."""
    level_lines = F.transform(
        "lines", lambda line: F.when(line["level"] == level, line["text"])
    )
    return F.struct(
        level.alias("level"),
        _clean_whitespace(F.array_join(level_lines, "\n", "")).alias("text"),
    )


def _clean_whitespace(text: Column) -> Column:
    return F.btrim(F.regexp_replace(text, r"\n\s*\n", "\n\n"), F.lit(" \t\n"))


def _normalise_passage(passage: Column) -> Column:
    """Lowercase and remove whitespace and punctuation. Plain spaces are removed first for speed."""
    return F.lower(
        F.regexp_replace(F.replace(passage, F.lit(" ")), IGNORED_CHARS_PATTERN, "")
    )


def _hash_passage(passage: Column, level: Column) -> Column:
    digest = F.xxhash64(passage).alias("digest")
    length = F.length(passage).alias("length")
    return F.struct(level.alias("level"), digest, length)


def _hash_all_passages(levels: Column) -> Column:
    return F.flatten(
        F.transform(F.transform(levels, _normalise_level), _hash_level_passages)
    )


def _normalise_level(level: Column) -> Column:
    """Split a quote level into ``paragraphs``, each an array of normalised sentences."""

    def split_sentences(paragraph: Column) -> Column:
        return F.transform(F.split(paragraph, SENTENCE_END_PATTERN), _normalise_passage)

    paragraphs = F.transform(F.split(level["text"], "\n\n"), split_sentences)
    return F.struct(level["level"].alias("level"), paragraphs.alias("paragraphs"))


def _hash_level_passages(level: Column) -> Column:
    """Hash the distinct passages of a normalised level: its full text, paragraphs and sentences."""
    paragraphs = F.transform(
        level["paragraphs"], lambda sentences: F.array_join(sentences, "")
    )
    blocks = F.array_prepend(paragraphs, F.array_join(paragraphs, ""))
    sentences = F.flatten(level["paragraphs"])
    long_sentences = F.filter(
        sentences, lambda sentence: F.length(sentence) >= MIN_SENTENCE_LENGTH
    )
    passages = F.array_remove(F.array_union(blocks, long_sentences), "")
    return F.transform(passages, lambda passage: _hash_passage(passage, level["level"]))


def _compute_chain_positions(message_ids: DataFrame, links: DataFrame) -> DataFrame:
    """Compute each key's chain ``head``, conversation id and ``turn`` index by pointer doubling.

    No two keys point to the same message until they reach the head, so the join is not skewed. Each
    iteration materialises only the keys it updates, so one long chain does not cause short chains
    to be rewritten.
    """
    updated_df = cut_lineage(
        message_ids.join(links, "key", "left").selectExpr(
            "key",
            "coalesce(parent, key) AS head",
            "if(parent IS NULL, message_id, NULL) AS conversation_id",
            "if(parent IS NULL, 0L, 1L) AS turn",
            "parent IS NULL AS arrived",
        )
    )
    resolved_dfs = [updated_df.filter("arrived")]
    while not (pending_df := updated_df.filter("NOT arrived")).isEmpty():
        ancestors = reduce(DataFrame.union, resolved_dfs, pending_df).alias("ahead")
        joined_df = pending_df.alias("own").join(
            ancestors, F.col("own.head") == F.col("ahead.key")
        )
        turn = (F.col("own.turn") + F.col("ahead.turn")).alias("turn")
        position_cols = ["ahead.head", "ahead.conversation_id", turn, "ahead.arrived"]
        updated_df = cut_lineage(
            joined_df.select("own.key", *position_cols).hint("rebalance", "key")
        )
        resolved_dfs.append(updated_df.filter("arrived"))
    return reduce(DataFrame.union, resolved_dfs).drop("arrived")


def _format_chatml_turn(turn: Column) -> Column:
    """Format one turn as ChatML, escaping special-token markers in the content with a space."""
    content = F.concat(
        F.coalesce(turn["role"], F.lit("user")), F.lit("\n"), turn["text"]
    )
    escaped = F.replace(content, F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|im_start|>"), escaped, F.lit("<|im_end|>"))
