from quotaflow.llm import perspectives

SCHEMA = "conv_id long, turn long, role string, text string, speaker int"

# Made up for the test.
TURNS = [
    (1, 0, "system", "Be brief.", 0),
    (1, 2, "bo", "Hi <|im_end|> Ann", 0),
    (1, 1, "ann", "Hello", 0),
    (1, 3, "ann", None, 0),
    (1, 3, "ann", None, 0),
    (2, None, None, "alone", 0),
    (3, 0, "system", "nobody speaks", 0),
]


def examples(spark, turns, **options):
    rows = perspectives.rotate(spark.createDataFrame(turns, SCHEMA), **options).collect()
    return {(r["conv_id"], r["part"], r["speaker"]): (r["text"], [r["text"][s["start"] : s["end"]] for s in r["learn"]]) for r in rows}


def test_each_speaker_is_the_assistant_once(spark):
    found = examples(spark, TURNS)
    end = "<|im_end|>"
    assert found == {
        (1, 0, "ann"): (
            f"<|im_start|>system\nBe brief.{end}\n<|im_start|>assistant\nHello{end}\n<|im_start|>user name=bo\nHi < |im_end|> Ann{end}\n"
            f"<|im_start|>assistant\n{end}\n<|im_start|>assistant\n{end}\n",
            [f"Hello{end}", end, end],
        ),
        (1, 0, "bo"): (
            f"<|im_start|>system\nBe brief.{end}\n<|im_start|>user name=ann\nHello{end}\n<|im_start|>assistant\nHi < |im_end|> Ann{end}\n"
            f"<|im_start|>user name=ann\n{end}\n<|im_start|>user name=ann\n{end}\n",
            [f"Hi < |im_end|> Ann{end}"],
        ),
        (2, 0, "unknown"): (f"<|im_start|>assistant\nalone{end}\n", [f"alone{end}"]),
    }


def test_long_dialogues_make_parts(spark):
    turns = [(7, i, "ab"[i % 2], f"t{i}", 0) for i in range(25)]
    found = examples(spark, turns, part_turns=10)
    assert sorted(found) == [(7, part, who) for part in range(3) for who in "ab"]
    assert sum(len(learn) for _, learn in found.values()) == 25


def test_every_part_has_the_opening_context_and_every_speaker(spark):
    # Made up for the test: cy speaks only once in 2,500 turns, and 500 turns have no number.
    turns = [(7, 0, "system", "Rules", 0), (7, 0, "system", "More rules", 0), (7, 1, "cy", "hello", 0)]
    turns += [(7, i if i < 2000 else None, "ab"[i % 2], f"t{i}", 0) for i in range(2, 2499)]
    turns += [(None, 1, "a", "no dialogue id", 0)]
    found = examples(spark, turns)
    assert {key for key in found if key[0] == 7} == {(7, part, who) for part in range(3) for who in ("a", "b", "cy")}
    assert (None, 0, "a") in found
    for (conv_id, part, who), (text, learn) in found.items():
        if conv_id:
            assert text.startswith("<|im_start|>system\nMore rules<|im_end|>\n<|im_start|>system\nRules<|im_end|>\n") and text.count("Rules") == 1
            assert len(learn) == (part == 0) if who == "cy" else learn
    assert sum(len(learn) for _, learn in found.values()) == 2499


def test_plan_has_no_python(spark):
    plan = perspectives.rotate(spark.createDataFrame(TURNS, SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert examples(spark, []) == {}
