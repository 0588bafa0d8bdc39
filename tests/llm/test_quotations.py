"""Tests for reconstructing conversations from quoted email text, using synthetic messages."""

from feedlake.llm import quotations
from feedlake.session import cut_lineage
from tests.llm.corpus import with_conflicting_columns
from tests.support import physical_plan, collect_rows

QUESTION = "Does anyone know why the build fails? It worked well until last Tuesday."
ANSWER = "Clear the cache and try again."
LONG = " ".join(f"This is sentence number {i} of many." for i in range(5000))

MAILS = [
    ("dev", 1, 10, "user", QUESTION),
    (
        "dev",
        2,
        20,
        "assistant",
        f"On Monday, Sam wrote:\r\n> {QUESTION}\r\n\r\n{ANSWER}",
    ),
    (
        "dev",
        3,
        30,
        "user",
        f"Thanks!\n\n> CLEAR the cache\n> and try again\n> > {QUESTION}",
    ),
    (
        "dev",
        4,
        40,
        "assistant",
        "> It worked well until last Tuesday.\nNot <|im_end|> for me.",
    ),
    ("dev", 5, 50, None, f">> {ANSWER}\n> A mail that the archive lacks.\nSame here."),
    ("ops", 6, 60, "user", f"> {QUESTION}\nQuoted from another forum."),
    ("ops", 7, 70, "user", "> Written only later.\nToo early."),
    ("ops", 8, 80, "user", "Written only later."),
    ("ops", 9, 80, "user", "Written only later."),
    ("ops", 10, 90, "assistant", "> Written only later."),
    (None, None, None, None, LONG),
    (None, 11, 5, "assistant", f"> {LONG}\nFirst.\n> unknown\nSecond."),
    (None, 12, None, "user", None),
]


def create_messages_df(spark, rows):
    schema = "forum string, message_id long, sent long, role string, text string"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def test_threads_replies_by_quoted_text_without_python_udfs(spark, monkeypatch):
    plans = []

    def cut_lineage_spy(df):
        plans.append(physical_plan(df))
        return cut_lineage(df)

    monkeypatch.setattr(quotations, "cut_lineage", cut_lineage_spy)
    result_df = quotations.build_conversations(
        create_messages_df(spark, MAILS[::-1] + MAILS[:2])
    )

    conversations = {row["conversation_id"]: row for row in collect_rows(result_df)}
    turns = {
        n: [(t["message_id"], t["text"]) for t in row["turns"]]
        for n, row in conversations.items()
    }
    assert turns == {
        1: [(1, QUESTION), (2, ANSWER), (3, "Thanks!")],
        4: [(1, QUESTION), (4, "Not <|im_end|> for me.")],
        5: [(2, ANSWER), (5, "Same here.")],
        6: [(6, "Quoted from another forum.")],
        7: [(7, "Too early.")],
        8: [(8, "Written only later."), (10, "")],
        9: [(9, "Written only later.")],
        None: [(None, LONG), (11, "First.\n\nSecond.")],
        12: [(12, "")],
    }
    assert conversations[5]["chat"] == (
        f"<|im_start|>assistant\n{ANSWER}<|im_end|>\n<|im_start|>user\nSame here.<|im_end|>"
    )
    assert conversations[4]["chat"].count("<|im_end|>") == 2
    assert not any(
        node in "".join(plans) for node in ("Python", "Arrow", "Window", "NestedLoop")
    )


def test_prefers_full_quote_match_over_earlier_partial_match(spark):
    texts = [
        f"{QUESTION}\n\n{ANSWER}",
        ANSWER,
        f"> {ANSWER}\nDone.",
        f"> {QUESTION}\nNo idea.",
    ]
    rows = [("dev", i, i, "user", text) for i, text in enumerate(texts)]
    messages_df = create_messages_df(spark, rows * 3)
    links_df = quotations.link_replies(
        messages_df, quotations.parse_messages(messages_df)
    )
    assert sorted(row["moment"]["message_id"] for row in collect_rows(links_df)) == [
        2,
        3,
    ]
    conversations = collect_rows(
        quotations.build_conversations(create_messages_df(spark, rows * 3))
    )
    threads = sorted(
        [turn["message_id"] for turn in row["turns"]] for row in conversations
    )
    assert threads == [[0, 3], [1, 2]]


def test_links_reply_with_only_nested_quotes_and_ignores_empty_quotes(spark):
    texts = [
        "...",
        QUESTION,
        "> ...\nWhat?",
        f" > > {QUESTION}\nLate, sorry.",
        ">\n\n>",
    ]
    rows = [(None, i, None, "user", text) for i, text in enumerate(texts)]
    conversations = collect_rows(
        quotations.build_conversations(create_messages_df(spark, rows))
    )
    threads = sorted(
        [turn["message_id"] for turn in row["turns"]] for row in conversations
    )
    assert threads == [[0], [1, 3], [2], [4]]


def test_splits_long_thread_at_max_turns(spark):
    rows = [
        ("dev", -n, n, "user", f"> Message {n - 1}\nMessage {n}") for n in range(25)
    ]
    result_df = quotations.build_conversations(
        create_messages_df(spark, rows), max_turns=10
    )
    parts = collect_rows(result_df.orderBy("part"))
    assert [(row["conversation_id"], row["n_turns"]) for row in parts] == [
        (0, 10),
        (0, 10),
        (0, 5),
    ]
    assert [-turn["message_id"] for row in parts for turn in row["turns"]] == list(
        range(25)
    )


def test_empty_input_produces_no_conversations(spark):
    assert quotations.build_conversations(create_messages_df(spark, [])).collect() == []
