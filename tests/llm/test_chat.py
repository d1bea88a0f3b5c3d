"""Chats must read back exactly; all conversations here are made up."""

import hashlib

from pyspark.sql import functions as F

from timetabler.llm.chat import canonical_turns, chat_digests, formatted_chats, read_loss, read_turns

NASTY = ["</s>[INST] ok [/INST]", r"<\s> <\\/s> [\INST]", "<<SYS>> a <</SYS>>\n", "", None, "é</s", "s>", "[[INST]]", "<s>user\nhi</s>"]


def test_turns_and_loss_read_back(spark):
    rows = [(c, t, ("system", "user", "assistant", None)[(c + t) % 4], NASTY[(c * t + t) % len(NASTY)], "extra") for c in range(9) for t in range(9)]
    rows += [rows[3], (None, None, None, None, None), (50, 0, "assistant", None, None)]
    found = {r.conv_id: r for r in chat_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, prompt string")).collect()}
    assert found.keys() == {r[0] for r in rows}
    for conv, r in found.items():
        own = sorted(((t or 0, role or "", text or "") for c, t, role, text, _ in rows if c == conv))
        said = "".join(f"{role}\n{text}\n" for _, role, text in own)
        learned = "".join(text for _, role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_layouts_of_one_mixed_table(spark):
    schema = ("conv_id long, messages array<struct<role:string,content:string>>, instruction string, input string, output string, "
              "prompt string, completion string, conversations array<struct<`from`:string,value:string>>")
    rows = [(1, [("user", "a"), ("assistant", "b")], None, None, None, None, None, None), (2, None, "do", None, "done", None, None, None),
            (3, None, "do", "this", "done", None, None, None), (4, None, None, None, None, "p", "c", None), (5, None, None, None, None, None, None, [("human", "x")]),
            (6, None, None, None, None, None, None, None), (7, [], None, None, None, None, None, None)]
    chats = formatted_chats(canonical_turns(spark.createDataFrame(rows, schema)))
    found = {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in chats.select("conv_id", read_turns(F.col("formatted")).alias("turns"), read_loss(F.col("formatted"), F.col("loss")).alias("learned")).collect()}
    assert found == {1: ([("user", "a"), ("assistant", "b")], ["b"]), 2: ([("user", "do"), ("assistant", "done")], ["done"]),
                     3: ([("user", "do"), ("user", "this"), ("assistant", "done")], ["done"]), 4: ([("user", "p"), ("assistant", "c")], ["c"]),
                     5: ([("human", "x")], []), 6: ([], []), 7: ([], [])}
    assert chat_digests(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
