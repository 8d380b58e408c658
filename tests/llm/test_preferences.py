from ladderflow.llm.preferences import format_preferences

TURNS = "array<struct<role: string, text: string>>"


def text(turns):
    return "".join(f"<|{r or ''}|>\n{t or ''}<|end|>\n" for r, t in turns or [])


def test_prompt_completions_and_learned_text(spark):
    # Chat turns made up for the test.
    u, a, b = ("user", "hi"), ("assistant", "hello 😀"), ("assistant", "go away")
    pairs = [([u, a], [u, b]), ([u, a, u, a], [u, a, u, b, u]), ([u, a], [u, a]), ([u], [u, a]), ([a], [b]), (None, [a]),
             ([], []), ([(None, None), a], [(None, None), b]), ([("user", None), a], [("user", ""), a]), ([u, a] * 300, [u, a] * 299 + [u, b])]
    df = spark.createDataFrame([(i, c, r, "x") for i, (c, r) in enumerate(pairs)],
                               f"pair_id long, chosen {TURNS}, rejected {TURNS}, prompt string")
    got = {r.pair_id: r for r in format_preferences(df).collect()}
    for i, (c, r) in enumerate(pairs):
        c, r = c or [], r or []
        n = next((k for k, (x, y) in enumerate(zip(c, r)) if x != y), min(len(c), len(r)))
        row = got[i]
        assert (row.shared_turns, row.prompt, row.chosen, row.rejected) == (n, text(c[:n]), text(c[n:]), text(r[n:]))
        for whole, spans, rest in ((row.chosen, row.chosen_learned, c[n:]), (row.rejected, row.rejected_learned, r[n:])):
            assert [whole[s.begin:s.end] for s in spans] == [f"{t}<|end|>\n" for role, t in rest if role == "assistant"]
    assert [i for i in got if got[i].usable] == [0, 1, 4, 7, 9]
    assert format_preferences(df.limit(0)).count() == 0
