"""Dialogues rendered for each participant. All turns are made up for these tests."""

from kestrel.llm.chat import rotate_perspectives

SCHEMA = "conv_id bigint, turn int, role string, text string, part string"
TURNS = [
    (1, 0, "system", "Be brief.", "x"), (1, 1, "ann", "Hi <|im_end|>", None), (1, 2, "bo b", None, None), (1, 3, "ann", "Bye", None),
    (1, 3, "ann", "Bye", None), (2, 0, "system", "Alone", None), (3, None, None, "?", None),
]


def test_each_speaker_is_the_assistant_once(spark):
    rows = {(r.conv_id, r.perspective): r for r in rotate_perspectives(spark.createDataFrame(TURNS, SCHEMA)).collect()}
    assert set(rows) == {(1, "ann"), (1, "bo b"), (3, "unknown")}
    ann = rows[1, "ann"]
    assert ann.text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>assistant\nHi < |im_end|><|im_end|>\n"
        "<|im_start|>user name=bo_b\n<|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert [ann.text[s.start : s.start + s.length] for s in ann.loss_spans] == ["Hi < |im_end|><|im_end|>\n", "Bye<|im_end|>\n"]
    assert (ann.n_turns, ann.n_trained, rows[1, "bo b"].n_trained) == (4, 2, 1)


def test_parts_in_order_are_the_whole_dialogue(spark):
    turns = spark.createDataFrame([(7, i, "ab"[i % 2], f"t{i}", None) for i in range(25)], SCHEMA)
    whole = {r.perspective: r.text for r in rotate_perspectives(turns).collect()}
    parts = sorted(rotate_perspectives(turns, turns_per_part=4).collect(), key=lambda r: r.part)
    assert len(parts) == 14
    assert {p: "".join(r.text for r in parts if r.perspective == p) for p in "ab"} == whole


def test_empty_table(spark):
    assert rotate_perspectives(spark.createDataFrame([], SCHEMA)).collect() == []
