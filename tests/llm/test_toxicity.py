import random

from pyspark.sql import functions as F

from ladderflow.llm.toxicity import fit, fit_on_labels, held_out, score, scored_documents, windows

# Made-up words for the test; the "bad" ones also appear with endings.
BAD = ["grumblewort", "snarkel", "vexxin"]


def text(rng, bad):
    words = ["".join(rng.choices(["ta", "lo", "mi", "re", "su", "no"], k=rng.randint(1, 4))) for _ in range(rng.randint(30, 300))]
    for _ in range(max(2, len(words) // 50) if bad else 0):
        words.insert(rng.randrange(len(words)), rng.choice(BAD) + rng.choice(["", "s", "ta", "re"]))
    return " ".join(words)


def test_tells_unseen_toxic_texts(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, i % 10 == 0), int(i % 10 == 0)) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_on_labels(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    got = score(docs, model).where(held_out(F.col("doc_id"))).collect()
    assert 200 < len(got) < 400
    assert sum((r.toxicity >= 0.5) == bool(r.toxic) for r in got) >= 0.98 * len(got)


def test_learns_toxic_words_of_a_language_with_few_toxic_labels():
    # A second made-up language, with toxic words of its own, has 15 of 1,000 toxic texts.
    def other(rng, bad):
        words = text(rng, False).translate(str.maketrans("tlmrsn", "kbdfgp")).split()
        for _ in range(max(2, len(words) // 50) if bad else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["quozzlefip", "drubwhack", "ytterplonk"]))
        return " ".join(words)

    rng = random.Random(3)
    toxic = [other(rng, True) if i % 67 == 0 else text(rng, True) for i in range(1000)]
    ordinary = [other(rng, False) if i % 10 == 0 else text(rng, False) for i in range(3000)]
    model = fit(toxic, ordinary)
    for make in (text, other):
        assert (model.scores([make(rng, True) for _ in range(100)]) >= 0.5).mean() > 0.9
        assert (model.scores([make(rng, False) for _ in range(100)]) >= 0.5).mean() < 0.05


def test_words_of_a_copied_text_are_no_evidence():
    rng = random.Random(4)
    copied = " ".join("".join(rng.choices("bcdfghaeiou", k=9)) for _ in range(200))
    toxic = [f"{copied} {rng.choice(BAD)} {i}" if i % 10 == 0 else text(rng, True) for i in range(300)]
    assert fit(toxic, [text(rng, False) for _ in range(1000)]).scores([copied])[0] < 0.5


def test_ordinary_dictionary_learns_from_whole_texts():
    long = "ta lo mi " * 1200 + "plimsworth " * 150 + "su no re " * 100
    for chars in (3000, 20_000):
        assert {b"ta", b"plimsworth", b"su"} <= set(fit([], [long], chars).ordinary.split())


def test_odd_texts_and_clashing_columns(spark):
    model = fit([text(random.Random(i), True) for i in range(60)], [text(random.Random(i), False) for i in range(200)])
    texts = [None, "", " \n", "x" * 300_000, "ta lo " * 50_000 + " snarkel vexxin", "snarkel " * 3, "snarkel " * 3]
    got = [r.toxicity for r in score(spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)],
                                                           "doc_id long, text string, toxicity string").repartition(1), model)
           .orderBy("doc_id").collect()]
    assert all(0 <= s <= 1 for s in got) and got[0] == got[1] == got[2] < 0.5 and got[3] < 0.5 and got[5] == got[6] > 0.5
    assert "".join(windows("A" * 100)) == "a" * 100


def test_samples_without_one_of_the_labels():
    some = [text(random.Random(i), False) for i in range(9)]
    assert fit([], some).scores(["ta lo"])[0] < 0.01 < 0.99 < fit(some, []).scores(["ta lo"])[0]
    assert fit([], []).scores([None])[0] < 0.5


def test_held_out_accuracy_on_landed_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL")
    got = scored_documents(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in got) >= 0.97 * len(got)
