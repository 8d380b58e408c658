import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from ladderflow.llm.packing import VOCABULARY, best_fit, load_tokenizer, pack

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
ODD = ["", " ", "  a", "a  b   c ", "\n\n x\t y", "it's  we'll x\x1c y ", "<|endoftext|> a <|endoftext|>", "été 😀́ 12a3", "x" * 20_000,
       " " * 20_000 + "a", "\r\n \r\n", "ＡＢ　c"]


def test_ids_agree_with_the_tokenizers_library():
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices("ab é'st .,\n\t0<|", k=rng.randint(1, 200))) for _ in range(500)]
    mine, theirs = load_tokenizer(PATH), Tokenizer.from_file(PATH)
    for text in texts:
        assert mine(text).tolist() == theirs.encode(text, add_special_tokens=False).ids, text[:80]


def test_any_number_of_spaces_in_a_row():
    mine, theirs = load_tokenizer(PATH), Tokenizer.from_file(PATH)
    many = 1_100_000
    for text in (" " * 2 * many, "a" + " " * many + "b", "\n" * many + "b", "x " + "\n" * 60_001 + "<|endoftext|> " + "\u3000\t" * 30_000 + " 1", "a" * many,
                 "\r\n" * many + "\x1c"):
        assert mine(text).tolist() == theirs.encode(text, add_special_tokens=False).ids, text[:9]


def test_best_fit_leaves_no_room_that_a_later_piece_could_use():
    rng = random.Random(5)
    for capacity in (1, 7, 100, 2048):
        for most in (1, 50, 3000):
            counts = Counter(min(capacity, 1 + int(rng.expovariate(3 / capacity))) for _ in range(most))
            filled, placed = Counter(), Counter()
            for length, rank, end, first, offset in best_fit(counts, capacity):
                assert rank == placed[length]
                placed[length] = end
                for sequence in range(first, first + end - rank):
                    assert filled[sequence] == offset
                    filled[sequence] += length
            assert placed == counts and max(filled.values()) <= capacity
            total = sum(k * n for k, n in counts.items())
            assert len(filled) <= 11 / 9 * -(-total // capacity) + 1 or len(filled) <= sum(n for k, n in counts.items() if 2 * k > capacity)


def test_pieces_restore_every_document(spark):
    capacity = 50
    texts = [None, *ODD, *["a b c"] * 40, "word " * 500]
    docs = spark.createDataFrame([(i // 2, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(5)
    rows = pack(docs, PATH, capacity).collect()
    tokenizer = Tokenizer.from_file(PATH)
    expected = Counter()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
        expected.update((i // 2, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(bounds, bounds[1:])))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    at = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at[r.sequence_id]
        at[r.sequence_id] += r.length
    assert max(at.values()) <= capacity and len(at) <= sum(at.values()) / capacity + 2
    assert pack(docs.limit(0), PATH).count() == 0
