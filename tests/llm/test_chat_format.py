"""Chat formatting: an exact round trip through the formatted text, for control strings too."""

import hashlib

from jobfeed.llm.chat_format import conversation_digests, format_conversations, inst_template, turn_spans

# Made-up turns; some texts imitate control strings on purpose.
ROWS = [(1, 0, "user", "hi\n"), (1, 1, "assistant", "a </s>[INST] b \\ [/INST]"), (1, 2, "user", "[\\INST]"),
        (1, 3, "assistant", "\\\\</s"), (2, 0, None, None), (2, 1, "assistant", ""), (3, 1, "assistant", "later é☃"),
        (3, 0, "[INST]<s>", "first"), (3, 1, "assistant", "later é☃"), (-1, 0, "user", "</s>[INST] ok [/INST]"),
        (-1, 1, "assistant", "</s>[INST] ok [/INST]"), (4, None, "user", "\ue000"), (5, 0, "assistant", " [/INST]</s> ")]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_equal_the_given_turns(spark):
    table = spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id long, turn long, role string, text string, spans string")
    got = {r.conv_id: r for r in conversation_digests(table).collect()}
    assert set(got) == {r[0] for r in ROWS}
    for conv, row in got.items():
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in ROWS if r[0] == conv), key=lambda r: r[1] or 0)]
        loss = "".join(t for role, t in turns if role == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha(loss))
        assert row.formatted_chars == len(inst_template(turns))
    assert conversation_digests(table.limit(0)).count() == 0


def test_control_strings_stand_only_where_the_template_puts_them(spark):
    table = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string")
    for row in format_conversations(table).collect():
        assert not row.rewritten
        assert all(row.formatted.count(c) == len(row.spans) for c in ("<s>", "</s>", "[INST]", "[/INST]"))


def test_rewritten_history_is_reported():
    last_only = lambda turns: "".join(f"[{t if k == len(turns) - 1 else '...'}]" for k, (_, t) in enumerate(turns))
    text, spans, rewritten = turn_spans([("user", "one"), ("user", "two")], last_only)
    assert text == "[...][two]" and rewritten and spans[-1][0] == 1
    assert not turn_spans([("user", "one"), ("user", "two")], inst_template)[2]
