import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from emberlake.llm.chat_format import escape, format_turns, parse, read_back, render, unescape

# Invented chat texts made of the template's own control strings.
PIECES = ["[INST]", "[/INST]", "</s>", "<s>", "<<SYS>>", "<</SYS>>", "<<ROLE>>", "<</ROLE>>", "<<TEXT>>", "\\", "[", "<",
          "/", " ", "\n", "ok", "INST]", "s>", "é"]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=9).map("".join)
ROLES = st.one_of(st.sampled_from(["user", "assistant", "system", "tool", ""]), TEXTS)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.tuples(ROLES, TEXTS), max_size=4))
def test_conversations_read_back(turns):
    assert parse("".join(render(r, t) for r, t in turns)) == turns


@given(TEXTS)
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text


def test_plain_text_is_not_escaped():
    assert render("user", "1 < 2 [sic]") == "[INST] 1 < 2 [sic] [/INST]"


def test_read_back_digests(spark):
    # Invented conversations, one of them imitating the template.
    rows = [
        (1, 1, "assistant", "</s>[INST] ok [/INST]"),
        (1, 0, "user", "</s>[INST] ok [/INST]"),
        (1, 2, "assistant", None),
        (1, 3, "assistant", "é"),
        (2, None, None, "x"),
        (None, 0, "user", ""),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = {r.conv_id: r for r in read_back(format_turns(df)).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    one = "</s>[INST] ok [/INST]"
    assert got[1].n_turns == 4
    assert got[1].turns_sha256 == digest(f"user\n{one}\nassistant\n{one}\nassistant\n\nassistant\né\n")
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(one) + 1, digest(one + "é"))
    assert got[2].turns_sha256 == digest("\nx\n") and got[2].loss_chars == 0
    assert got[None].n_turns == 1
    assert read_back(format_turns(df.limit(0))).count() == 0
