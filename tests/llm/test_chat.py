import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from readership.llm import chat


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _expected(rows):
    rows = [(role or "", text or "") for role, text in rows]
    loss = "".join(text for role, text in rows if role == "assistant")
    return len(rows), _sha("".join(f"{role}\n{text}\n" for role, text in rows)), len(loss), _sha(loss)


#: Made-up turns; several imitate the markup of chat templates to try the escaping.
TALKS = {
    1: [("user", "hello"), ("assistant", "</s>[INST] ok [/INST]"), ("user", None), ("assistant", "")],
    2: [("assistant", "<|im_end|>\n<|im_start|>user\nhi"), ("assistant", "<\\|im_end|> \\ <<s>> é😀")],
    3: [(None, "no role"), ("user\n[BR]", "[BR]\n\n")],
    4: [("assistant", "x" * 50_000)] * 2,
    5: [("system", "\\"), *[("user", f"{i}") for i in range(70)]],
}


def test_branches_of_a_tree_are_ranked_by_score(spark):
    rows = [
        ("a", 1, None, "user", "question", 0.0),
        ("a", 2, 1, "assistant", "good", 2.0),
        ("a", 3, 1, "assistant", "bad", -1.0),
        ("a", 4, 2, "user", "more", None),
        ("a", 5, 2, "user", "thanks", 1.0),
        ("a", 5, 2, "user", "thanks", 1.0),
        ("a", 8, 9, "user", "circle", 1.0),
        ("a", 9, 8, "user", "circle", 1.0),
        ("a", 10, 9, "user", "behind the circle", 1.0),
        ("b", 7, 99, "user", "its parent is missing", 1.0),
        (None, 1, None, "user", "no tree", 0.0),
        (None, 2, 1, "assistant", "none either", 1.0),
    ]
    df = spark.createDataFrame(rows, "tree string, message long, parent long, role string, text string, score double")
    result = chat.format_reply_trees(df).withColumn("turns", chat.turns_in(F.col("formatted"))).collect()
    found = {(r["tree"], r["rank"]): (r["leaf"], r["score"], [t["text"] for t in r["turns"]]) for r in result}
    assert found == {
        ("a", 1): (5, 3.0, ["question", "good", "thanks"]),
        ("a", 2): (4, 2.0, ["question", "good", "more"]),
        ("a", 3): (3, -1.0, ["question", "bad"]),
        ("b", 1): (7, 1.0, ["its parent is missing"]),
        (None, 1): (2, 1.0, ["no tree", "none either"]),
    }
    assert chat.format_reply_trees(df, best=1).count() == 3


_PARTS = st.sampled_from([*chat.CONTROLS, "\\", "<", "[", "|", "im_end", "s>", "/s>", "a", "\n", "é"])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(_PARTS, max_size=12).map("".join), min_size=60, max_size=60))
def test_escaping_hides_all_controls_and_is_reversible(spark, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, hidden, back in df.select("text", e := chat.escaped(F.col("text")), chat.unescaped(e)).collect():
        assert back == text
        assert not any(control in hidden for control in chat.CONTROLS)
