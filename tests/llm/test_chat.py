import random

from bizcal.llm.chat import END, rotate_perspectives

SCHEMA = "conv_id long, turn int, role string, text string, perspective int"


def test_every_speaker_is_the_assistant_once(spark):
    # Dialogues made up for this test.
    rows = [(1, 0, "system", "Be kind.", 9), (1, 1, "ann", "Hi!", 9), (1, 2, "bo", "Hé, Ann", 9), (1, 3, "ann", None, 9),
            (1, 3, "ann", None, 8), (1, 4, None, "(noise)", 9), (2, None, "bo", "alone", 9), (3, 0, "system", "empty", 9),
            (None, 0, "cy", "no id", 9)]
    got = {(r.conv_id, r.perspective): r for r in rotate_perspectives(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {(1, "ann"), (1, "bo"), (2, "bo"), (None, "cy")}
    ann = got[1, "ann"]
    assert ann.rendered == ("<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi!<|end|>\n<|user name=bo|>\nHé, Ann<|end|>\n"
                            "<|assistant|>\n<|end|>\n<|user|>\n(noise)<|end|>\n")
    assert [ann.rendered[s.start:s.end] for s in ann.trained] == ["Hi!" + END, END]
    bo = got[1, "bo"]
    assert [bo.rendered[s.start:s.end] for s in bo.trained] == ["Hé, Ann" + END]
    assert ann.n_turns == bo.n_turns == 5


def test_long_dialogues_come_in_parts(spark):
    rows = [(1, i, "ab"[i % 2], f"turn {i}", None) for i in range(25)]
    got = rotate_perspectives(spark.createDataFrame(rows, SCHEMA), turns_per_part=10).orderBy("part").collect()
    for who in "ab":
        parts = [r for r in got if r.perspective == who]
        assert [r.n_turns for r in parts] == [10, 10, 5]
        text = "".join(r.rendered for r in parts)
        assert [text.index(f"turn {i}<") for i in range(25)] == sorted(text.index(f"turn {i}<") for i in range(25))
    assert rotate_perspectives(spark.createDataFrame([], SCHEMA)).count() == 0


def expected(rows):
    """Every view rendered turn by turn."""
    views = {}
    low = lambda x: (x is not None, x)
    for conv in {r[0] for r in rows}:
        turns = sorted({(r[1], r[2], r[3] or "") for r in rows if r[0] == conv}, key=lambda t: tuple(map(low, t)))
        for who in {t[1] for t in turns} - {"system", None}:
            text, spans = "", []
            for _, speaker, words in turns:
                name = "" if speaker is None else f" name={speaker}"
                text += {who: "<|assistant|>\n", "system": "<|system|>\n"}.get(speaker, f"<|user{name}|>\n")
                if speaker == who:
                    spans.append((len(text), len(text) + len(words + END)))
                text += words + END
            views[conv, who] = (0, len(turns), text, spans)
    return views


def test_equals_rendering_turn_by_turn(spark):
    # Dialogues made up for this test: one of 1,000 turns, and many short ones with odd rows.
    rng = random.Random(3)
    rows = [(-1, i, rng.choice(["ann", "bo", "søren 😀"]), f"turn {i}", None) for i in range(1000)]
    rows += [(rng.choice([None, *range(20)]), rng.choice([None, *range(6)]), rng.choice([None, "system", "a", "bob", "", "assistant"]),
              rng.choice([None, "", "é", "well 😀 then", "x" * 300]), None) for _ in range(400)]
    got = rotate_perspectives(spark.createDataFrame(rows, SCHEMA)).collect()
    views = {(r.conv_id, r.perspective): (r.part, r.n_turns, r.rendered, [tuple(s) for s in r.trained]) for r in got}
    assert len(got) == len(views) and views == expected(rows)
