"""Reply order of mail-style messages made up for the test."""

from drover.llm.quoted_replies import order_replies

MESSAGES = [
    (1, 0, "ann", "Shall we meet on Monday?\nBring the plans."),
    (1, 1, "bob", "On Sunday, Ann wrote:\n> Shall we  meet on monday?\n> Bring the plans.\nYes."),
    (1, 2, "cat", ">> Bring the plans.\n> Yes.\nWhich plans?"),
    (1, 3, "dan", "Something else."),
    (1, 4, "ann", " > Which plans?\nAll > some."),
    (2, 0, "eve", "> Something else.\nFrom another list."),
    (2, 1, "eve", "> never said by anyone\nOdd."),
    (3, 5, None, None), (3, None, "x", "> Yes.\nno turn"), (None, 1, "x", ""), (1, 3, "dan", "Something else."),
]


def test_reply_order(spark):
    df = spark.createDataFrame(MESSAGES, "conv_id bigint, turn bigint, role string, text string")
    rows = order_replies(df).collect()
    assert len(rows) == len(MESSAGES)
    found = {(r.conv_id, r.turn): (r.text, r.to_conv_id, r.to_turn, r.thread_id, r.depth) for r in rows}
    assert found[1, 0] == (MESSAGES[0][3], None, None, 1, 0)
    assert found[1, 1] == ("Yes.", 1, 0, 1, 1)
    assert found[1, 2] == ("Which plans?", 1, 1, 1, 2)
    assert found[1, 3] == ("Something else.", None, None, 1, 0)
    assert found[1, 4] == ("All > some.", 1, 2, 1, 3)
    assert found[2, 0] == ("From another list.", 1, 3, 1, 1)
    assert found[2, 1] == ("Odd.", None, None, 2, 0)
    assert found[3, 5] == (None, None, None, 3, 0)
    assert found[3, None] == ("no turn", None, None, 3, 0)
    assert found[None, 1] == ("", None, None, None, 0)


def test_quotes_of_any_conversation_and_circles(spark):
    messages = [
        (1, 0, "> Written later.\nAn answer."), (2, 0, "Written later."), (2, 1, "> An answer.\nThanks."),
        (5, 0, "> Second.\nFirst."), (6, 0, "> Third.\nSecond."), (7, 0, "> First.\nThird."), (8, 0, "> Third.\nBeside."),
        (9, 0, "> Same.\nSame."),
    ]
    df = spark.createDataFrame([(c, t, "a", text) for c, t, text in messages], "conv_id bigint, turn bigint, role string, text string")
    found = {(r.conv_id, r.turn): (r.to_conv_id, r.thread_id, r.depth) for r in order_replies(df).collect()}
    assert found == {
        (1, 0): (2, 2, 1), (2, 0): (None, 2, 0), (2, 1): (1, 2, 2),
        (5, 0): (None, 5, 0), (6, 0): (7, 5, 2), (7, 0): (5, 5, 1), (8, 0): (7, 5, 2), (9, 0): (None, 9, 0),
    }


def test_long_chain_and_empty_table(spark):
    texts = ["word 0"] + [f"> word {i - 1}\nword {i}" for i in range(1, 40)]
    df = spark.createDataFrame([(7, i, "a", t) for i, t in enumerate(texts)], "conv_id bigint, turn bigint, role string, text string")
    assert {r.turn: (r.text, r.depth) for r in order_replies(df).collect()} == {i: (f"word {i}", i) for i in range(40)}
    assert order_replies(df.limit(0)).collect() == []


def test_a_line_alone_does_not_link_conversations(spark):
    messages = [(1, 0, "> Do you come?\n> Yes\nGood."), (2, 0, "Yes"), (3, 0, "On " + "the day after " * 40 + "Ann wrote:\n> Yes\nFine.")]
    df = spark.createDataFrame([(c, t, "a", text) for c, t, text in messages], "conv_id bigint, turn bigint, role string, text string")
    assert {r.conv_id: (r.text, r.to_conv_id) for r in order_replies(df).collect()} == {1: ("Good.", None), 2: ("Yes", None), 3: ("Fine.", 2)}
