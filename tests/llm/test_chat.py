"""Chat examples read back to what was said. All turns are made up for the tests."""

from pyspark.sql import functions as F

from linenkit.llm.chat import CLOSE, conversations, examples, trained

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def test_each_reply_has_all_before_it_as_context(spark):
    turns = spark.createDataFrame([(1, 2, "user", "And?"), (1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 3, "assistant", "Bye")], SCHEMA)
    first, second = examples(turns).orderBy("example").select("*", trained().alias("reply")).collect()
    assert (first.reply, second.reply) == ("Hello", "Bye")
    assert first.text == "<turn user>\nHi</turn>\n<turn assistant>\nHello</turn>\n"
    assert second.text == first.text + "<turn user>\nAnd?</turn>\n<turn assistant>\nBye</turn>\n"
    assert second.text[second.loss_start:][:second.loss_length] == "Bye" and second.text.endswith("Bye" + CLOSE)
    assert first.n_examples == second.n_examples == 2


def test_round_trip_of_odd_turns(spark):
    texts = ["</turn>\n", "<turn user>\n", r"<\turn", r"<\\/turn>", "<<turn", "\\", "", None, "a\n</turn", "💬 <turn assistant>\nno", "$1 \\1", " x \n\n"]
    roles = ["assistant", "user", None, "", "tool > x\n</turn>\n", "系统", "a+b %41"]
    rows = [(i, i, 3 * i + k if i % 3 else None, roles[(i + k) % 7], texts[(5 * i + k) % 12]) for i in range(40) for k in range(i % 7 + 1)]
    turns = spark.createDataFrame([r[1:] for r in rows], SCHEMA).withColumns({"text_2": F.lit(1), "said": F.lit("x"), "id": F.lit(0)})
    found = {r.conv_id: r for r in conversations(examples(turns)).collect()}
    assert found.keys() == set(range(40))
    for conv, row in found.items():
        said = sorted(((r[2] is None, r[2] or 0, r[3] or "", r[4] or "") for r in rows if r[0] == conv))
        assert [tuple(t) for t in row.turns] == [t[2:] for t in said]
        assert "".join(row.replies) == "".join(t[3] for t in said if t[2] == "assistant")


def test_conversation_without_reply_and_empty_table(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Anyone?"), (None, 0, "assistant", "x"), (None, 1, "user", "y")], SCHEMA)
    rows = {(r.conv_id, r.example): r for r in examples(turns).collect()}
    assert rows.keys() == {(1, 1), (None, 1), (None, 2)}
    assert rows[1, 1].loss_length == rows[None, 2].loss_length == 0 and rows[None, 1].loss_length == 1
    assert conversations(examples(turns.limit(0))).count() == 0


def test_formatting_runs_no_python(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a")], SCHEMA)
    plan = conversations(examples(turns))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and plan.count("Exchange") == 1
