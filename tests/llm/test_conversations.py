"""All messages here are made up for the tests."""

from epiframe.llm.conversations import conversations


def quoted(text):
    return "\n".join(f"> {line}" for line in text.split("\n"))


def test_follows_quotes(spark):
    first, other = "Hello there,\nhow are you?", "Another start"
    second = f"On Monday, A wrote:\n{quoted(first)}\nFine, thanks!"
    third = f"{quoted(second)}\n\nGood."
    branch = f"{quoted(first).upper()}\nI'm well too"
    rows = [(1, first, "user", "t"), (2, second, "assistant", "t"), (3, third, None, "t"), (4, branch, "user", "t"),
            (5, other, "user", "t"), (6, "> unknown words\nreply", "user", "t"), (7, first, "user", "t"), (8, None, "user", None),
            (9, quoted(first) + "\nElsewhere", "user", "u"), (9, "repeat", "user", "u"), (None, "no id", "user", "t"), (10, "> \n>", None, "t")]
    messages = spark.createDataFrame(rows[:9] + rows[10:], "message_id long, text string, role string, thread string")
    found = {r["message_id"]: r for r in conversations(messages).collect()}
    assert {i: (r["conversation_id"], r["depth"], r["reply_to"]) for i, r in found.items()} == {
        1: (1, 0, None), 2: (1, 1, 1), 3: (1, 2, 2), 4: (1, 1, 1), 5: (5, 0, None), 6: (6, 0, None), 7: (7, 0, None),
        8: (8, 0, None), 9: (9, 0, None), 10: (10, 0, None)}
    assert found[2]["turn"] == "<|im_start|>assistant\nFine, thanks!<|im_end|>\n"
    assert found[3]["text"] == "Good."
    repeated = spark.createDataFrame(rows, "message_id long, text string, role string, thread string")
    assert conversations(repeated).count() == 10
    assert conversations(repeated.limit(0)).count() == 0


def test_long_chain_and_equal_replies(spark):
    texts = ["start"] + ["ok" if i % 3 else f"point {i}" for i in range(1, 60)]
    rows = [(0, texts[0])] + [
        (i, "\n".join([f"> {texts[i - 1]}", *([f"> > {texts[i - 2]}"] if i > 1 else []), texts[i]])) for i in range(1, 60)]
    messages = spark.createDataFrame(rows, "message_id long, text string").selectExpr("*", "'user' AS role", "'t' AS thread")
    found = conversations(messages).collect()
    assert {r["conversation_id"] for r in found} == {0}
    assert all((r["reply_to"] is None) == (r["message_id"] == 0) for r in found)
