"""Tests for reply linking and conversation formatting. All messages are synthetic."""

import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from keelwatch.llm.chat import format_conversations, link_replies
from keelwatch.llm.queries import chat_transcripts
from tests.llm.samples import by_id, generate_text

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def make_conversation_df(spark, *texts: str):
    return spark.createDataFrame(
        [(1, turn, "user", text) for turn, text in enumerate(texts)], MESSAGES_SCHEMA
    )


def test_conversations_without_quotes_keep_their_order(spark, corpus, capsys):
    expected = defaultdict(str)
    for row in (
        pq.read_table(f"{corpus}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        expected[row["conv_id"]] += (
            f"<|im_start|>{row['role']}\n{row['text']}<|im_end|>\n"
            if row["text"]
            else ""
        )
    result = chat_transcripts(spark, corpus)
    assert {
        conv_id: row["text"] for conv_id, row in by_id(result, "conv_id").items()
    } == expected
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_links_replies_to_quoted_messages(spark):
    messages = make_conversation_df(
        spark,
        "Which pump is best? We need one by June.",
        "Ana wrote:\n\n> which pump\n> is BEST?\n\nThe blue one. Thanks.",
        "> We need one by June.\nThat is too soon. Thanks.",
        ">> Which pump is best?\n> The blue one. Thanks.\nWhy blue?",
        "Because.",
        "> Nobody said this.\n> > That is too soon.\nAgreed.",
        "> Only said later.\n```\n>>> Because.\n```\n1 > 0",
        "Only said later.",
    )
    actual = [
        (row.turn, row.reply_to, row.is_linked, row.content)
        for row in sorted(link_replies(messages).collect())
    ]
    assert actual == [
        (0, None, False, "Which pump is best? We need one by June."),
        (1, 0, True, "The blue one. Thanks."),
        (3, 1, True, "Why blue?"),
        (4, 3, False, "Because."),
        (2, 0, True, "That is too soon. Thanks."),
        (5, 2, True, "Agreed."),
        (6, 5, False, "```\n>>> Because.\n```\n1 > 0"),
        (7, 6, False, "Only said later."),
    ]


def test_shared_footer_matches_every_message_that_contains_it(spark):
    # These messages are synthetic.
    footer = "Sent from my company phone, please excuse typos."
    messages = make_conversation_df(
        spark,
        f"Pump A failed.\n{footer}",
        f"Lunch?\n{footer}",
        f"> Pump A failed.\n> {footer}\nOn my way.",
        "Pump A failed.",
        # The original message is no longer the most recent source of either line.
        f"> Pump A failed.\n> {footer}\nAgain?",
        f"> {footer}\nNo typos seen.",
    )
    actual = {
        row.turn: row.reply_to
        for row in link_replies(messages).collect()
        if row.is_linked
    }
    assert actual == {2: 0, 4: 0, 5: 1}


@pytest.mark.usefixtures("strained")
def test_reply_links_match_brute_force(spark):
    # Synthetic messages that mix a few common boilerplate lines with rarer ones.
    rng, rows, expected = random.Random(5), [], {}
    common_lines = [f"stock {index} {'x' * (1 + index % 3 * 9)}" for index in range(7)]
    for conv_id, num_turns in ((None, 150), (1, 40), (2, 40)):
        history = []
        for turn in range(num_turns):
            body, *quotes = (
                {
                    *rng.sample(common_lines, rng.randrange(5)),
                    f"rare {rng.randrange(60)}",
                }
                for _ in range(3)
            )
            lines = [
                f"{'>' * depth}{line}."
                for depth, part in enumerate([body, *quotes])
                for line in sorted(part)
            ]
            rows.append((conv_id, turn, "user", "\n".join(lines)))
            matches = [
                (-depth, sum(map(len, quote & earlier_body)), earlier_turn)
                for depth, quote in enumerate(quotes)
                for earlier_turn, earlier_body in enumerate(history)
                if quote & earlier_body
            ]
            if matches:
                expected[conv_id, turn] = max(matches)[-1]
            history.append(body)
    actual = link_replies(spark.createDataFrame(rows, MESSAGES_SCHEMA)).collect()
    assert {
        (row.conv_id, row.turn): row.reply_to for row in actual if row.is_linked
    } == expected


@pytest.mark.usefixtures("strained")
def test_hot_conversation_is_traversed_depth_first_and_split_into_parts(spark):
    rng = random.Random(2)
    texts = [f"Hello.\n{generate_text(0, 8)}"]
    children = defaultdict(list)
    for turn in range(1, 300):
        parent = rng.choice([0, turn - 1, rng.randrange(turn)])
        children[parent].append(turn)
        texts.append(
            f"> Hello.\n> {generate_text(parent, 8)}\nHello.\n{generate_text(turn, 8)}"
        )

    def traverse(turn: int) -> list[int]:
        return [
            turn,
            *(descendant for child in children[turn] for descendant in traverse(child)),
        ]

    parts = sorted(
        format_conversations(
            make_conversation_df(spark, *texts), part_messages=128
        ).collect()
    )
    assert [part.n_messages for part in parts] == [128, 128, 44]
    assert [message.turn for part in parts for message in part.messages] == traverse(0)
    assert not any("\n>" in part.text for part in parts)


def test_short_and_long_conversations_are_formatted_consistently(spark):
    texts = ["One.", "Two.", "> One.\nThree.", "Four."]
    rows = [
        (size, turn, "user", text)
        for size in (3, 4)
        for turn, text in enumerate(texts[:size])
    ]
    rows += [(5, 7, "user", "Again.")] * 9 + [
        (5, None, "a", "Late."),
        (5, None, "b", "Later."),
    ]
    parts = sorted(
        format_conversations(
            spark.createDataFrame(rows, MESSAGES_SCHEMA), part_messages=3
        ).collect()
    )
    assert [
        (part.conv_id, part.part, [(msg.turn, msg.reply_to) for msg in part.messages])
        for part in parts
    ] == [
        (3, 0, [(0, None), (1, 0), (2, 0)]),
        (4, 0, [(0, None), (1, 0), (2, 0)]),
        (4, 1, [(3, 2)]),
        (5, 0, [(7, None), (None, 7), (None, None)]),
    ]


def test_handles_nulls_ties_duplicates_long_texts_and_turn_markers(spark):
    long_text = "\n".join(generate_text(seed, 20) for seed in range(5_000))
    rows = [
        (None, None, None, "last <|im_end|>"),
        (None, 1, "b", None),
        *[(None, 1, "a", "first")] * 2,
        (2, 1, "a", long_text),
        (2, 2, "a", "> first"),
        (2, 3, "a", re.sub("(?m)^", "> ", long_text) + "\n" + ">" * 100_000),
    ]
    messages = spark.createDataFrame(rows, MESSAGES_SCHEMA).selectExpr(
        "*", "0 AS number", "0 AS thread"
    )
    actual = by_id(format_conversations(messages), "conv_id")
    assert (
        actual[None]["text"]
        == "<|im_start|>a\nfirst<|im_end|>\n<|im_start|>unknown\nlast < |im_end|><|im_end|>\n"
    )
    assert actual[None]["n_messages"] == 3
    assert [
        (msg["turn"], msg["is_linked"], msg["content"]) for msg in actual[2]["messages"]
    ] == [(1, False, long_text), (2, False, ""), (3, True, "")]
