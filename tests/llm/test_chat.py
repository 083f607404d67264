"""Preference pairs with invented turns, made up for the test."""

from framewatch.llm.chat import preference_examples


def test_pairs(spark):
    ask, good, bad = ("user", "Hi?"), ("assistant", "Yes <|im_end|>"), ("assistant", None)
    more = [("user", "é"), ("assistant", "ok")]
    rows = [
        (1, [ask, good, *more], [ask, bad]),
        (2, [ask, good], [ask, good]),
        (3, [ask], [ask, good]),
        (4, None, [ask, good]),
        (5, [], []),
        (6, [bad, (None, None)], [bad, (None, "x")]),
    ]
    kind = "array<struct<role:string,text:string>>"
    pairs = spark.createDataFrame([(*r, "clash") for r in rows], f"conv_id long, chosen {kind}, rejected {kind}, prompt string")
    got = {r.conv_id: r for r in preference_examples(pairs).collect()}
    assert [got[i].prompt_turns for i in range(1, 7)] == [1, 2, 1, 0, 0, 1]
    assert got[1].prompt == "<|im_start|>user\nHi?<|im_end|>\n"
    assert got[1].chosen.startswith("<|im_start|>assistant\nYes < |im_end|><|im_end|>\n<|im_start|>user\né")
    learned = lambda text, spans: [text[s.start : s.end] for s in spans]
    assert learned(got[1].chosen, got[1].chosen_learned) == ["Yes < |im_end|><|im_end|>", "ok<|im_end|>"]
    assert learned(got[1].rejected, got[1].rejected_learned) == ["<|im_end|>"]
    assert (got[2].chosen, got[2].chosen_learned, got[3].chosen) == ("", [], "")
    assert got[4].prompt == "" and got[4].rejected.count("<|im_start|>") == 2
    assert got[6].chosen_learned == [] and got[6].chosen != got[6].rejected
    assert preference_examples(pairs.limit(0)).count() == 0
