from __future__ import annotations

from contrail.llm.quotes import reply_order


def test_replies_follow_what_they_quote(spark):
    # A made-up mailing list.
    messages = [
        (1, "Shall we meet on  Monday?\nI am free."),
        (2, "Monday is fine.\n> shall we meet on monday?\n> I am free."),
        (3, "> Monday is fine.\n> > Shall we meet on Monday?\nThen at ten."),
        (4, "Tuesday would be better.\n>I am free."),
        (5, "Lunch?"),
        (6, "Yes.\n> Lunch?\n> never written"),
        (7, "> quoted from elsewhere\nHello"),
        (8, None),
        (9, ">> Lunch?\nno direct quote"),
        (10, "ok\n>> Monday is fine.\n> Then at ten."),
        (10, "ok\n>> Monday is fine.\n> Then at ten."),
    ]
    rows = {r.message_id: r for r in reply_order(spark.createDataFrame(messages, "message_id long, text string")).collect()}
    assert {i: (r.conversation_id, r.depth, r.reply_to) for i, r in rows.items()} == {
        1: (1, 0, None),
        2: (1, 1, 1),
        3: (1, 2, 2),
        4: (1, 1, 1),
        5: (5, 0, None),
        6: (5, 1, 5),
        7: (7, 0, None),
        8: (8, 0, None),
        9: (9, 0, None),
        10: (1, 3, 3),
    }
    assert rows[3].text == "Then at ten." and rows[8].text == ""


def test_repeated_texts_stay_in_their_conversation(spark):
    # Made-up conversations that begin alike; the fourth message has the first one's words in another place.
    messages = [
        (1, "Hello"),
        (2, "How can I help?\n> Hello"),
        (3, "Good morning"),
        (4, "How can I help?\n> Good morning"),
        (5, "My order is late.\n> How can I help?\n> > Hello"),
        (6, "Hello"),
        (7, "How can I help?\n> Hello"),
        (8, "My order is late.\n> How can I help?\n> > Hello"),
        (9, "Which one?\n> My order is late.\n> > How can I help?"),
        (10, "The order of Monday is late.\nHello"),
        (11, "Hello"),
        (12, "Sorry.\n> The order of Monday is late.\n> Hello\n> (cut)"),
    ]
    rows = reply_order(spark.createDataFrame(messages, "message_id long, text string").repartition(5)).collect()
    assert {r.message_id: r.reply_to for r in rows} == {
        1: None, 2: 1, 3: None, 4: 3, 5: 2, 6: None, 7: 6, 8: 7, 9: 8, 10: None, 11: None, 12: 10,
    }


def test_long_chain_and_empty_table(spark):
    chain = [(i, f"message {i}\n> message {i - 1}") for i in range(40)]
    messages = spark.createDataFrame(chain, "message_id long, text string")
    assert {(r.message_id, r.conversation_id, r.depth) for r in reply_order(messages).collect()} == {(i, 0, i) for i in range(40)}
    assert reply_order(messages.limit(0)).count() == 0
