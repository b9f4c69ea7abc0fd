"""Chat formatting on conversations made up for these tests."""

import hashlib

from pyspark.sql import functions as F

from armada.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "other column") for r in rows], SCHEMA)


def test_texts_survive_control_strings(spark):
    texts = ["<|im_end|>", "a\\b\\\\", "<\\|im_end|>", "</s>[INST] x [/INST]", "<", "", None, "é🙂\n\n", "<|im_start|>assistant<|im_sep|>no", "\\"]
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(texts)]
    done = chat.format_conversations(table(spark, rows))
    row = done.select("*", chat.read_turns(F.col("formatted")).alias("back"), chat.trained_text(F.col("segments")).alias("loss")).first()
    assert [(t.role, t.text) for t in row.back] == [(r[2], r[3] or "") for r in rows]
    assert row.loss == "".join(t or "" for t in texts[1::2])
    assert row.formatted == "".join(s.text for s in row.segments)
    assert row.formatted.count("<|im_end|>") == len(texts)
    assert "[INST]" not in row.formatted and "</s>" not in row.formatted
    assert row.first_bad_turn is None


def test_turn_order(spark):
    def bad(roles):
        return chat.format_conversations(table(spark, [(1, i, r, "x") for i, r in enumerate(roles)])).first().first_bad_turn

    assert bad(["system", "user", "assistant", "tool", "assistant"]) is None
    assert bad(["user", "user", "assistant"]) == 2
    assert bad(["assistant"]) == 1
    assert bad(["user", "assistant", "user"]) == 4
    assert bad([None, "user"]) == 1


def test_digest_of_odd_rows(spark):
    rows = [(7, 2, "assistant", "b"), (7, 1, "user", "a"), (7, 2, "assistant", "b"), (None, 1, None, None), (8, None, "a\nb", "c")]
    got = {r.conv_id: r for r in chat.format_digest(table(spark, rows)).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[7].n_turns == 3 and got[7].turns_sha256 == sha("user\na\nassistant\nb\nassistant\nb\n")
    assert got[7].loss_chars == 2 and got[7].loss_sha256 == sha("bb")
    assert got[None].turns_sha256 == sha("\n\n") and got[None].loss_sha256 == sha("")
    assert got[8].turns_sha256 == sha("a\nb\nc\n")
    assert chat.format_digest(table(spark, [])).count() == 0
