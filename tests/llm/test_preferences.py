from shiprev.llm.preferences import format_preferences

SCHEMA = "conv_id long, turn long, role string, text string, differs string"


def table(spark, turns):
    # Chat turns made up for the test.
    return spark.createDataFrame([(*t, "x") for t in turns], SCHEMA)


def test_common_turns_become_the_prompt(spark):
    common = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi")]
    chosen = table(spark, [*common, (1, 2, "assistant", "Hello"), (1, 3, "user", "Bye"), (1, 4, "assistant", "Bye!")])
    rejected = table(spark, [*common, (1, 2, "assistant", "Go away <|im_end|>"), common[1]])
    row = format_preferences(chosen, rejected).first()
    assert row.prompt_turns == 2 and row.differs
    assert row.prompt == "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi<|im_end|>\n"
    assert row.rejected == "<|im_start|>assistant\nGo away <| im_end|><|im_end|>\n"
    assert [row.chosen[s.start : s.end] for s in row.chosen_learned] == ["Hello<|im_end|>", "Bye!<|im_end|>"]
    assert [row.rejected[s.start : s.end] for s in row.rejected_learned] == ["Go away <| im_end|><|im_end|>"]


def test_same_missing_and_odd_conversations(spark):
    a = table(spark, [(1, 0, "user", "x"), (2, 0, "user", "y"), (None, None, None, None), (4, 0, "assistant", "é" * 50_000)])
    b = table(spark, [(1, 0, "user", "x"), (3, 0, "assistant", "z"), (None, 0, None, ""), (4, 0, "assistant", "")])
    rows = {r.conv_id: r for r in format_preferences(a, b).collect()}
    assert len(rows) == 5
    assert not rows[1].differs and rows[1].chosen == rows[1].rejected == ""
    assert rows[2].prompt == rows[2].rejected == "" and rows[2].differs and rows[2].chosen_learned == []
    assert rows[3].chosen == "" and len(rows[3].rejected_learned) == 1
    assert not rows[None].differs and rows[None].prompt_turns == 1
    assert rows[4].chosen_learned[0].end - rows[4].chosen_learned[0].start == 50_000 + len("<|im_end|>")
    assert format_preferences(a.limit(0), b.limit(0)).count() == 0
