import os
import random
import zlib
from itertools import pairwise

import numpy as np
from tokenizers import Tokenizer

from thermalert.llm import packing
from thermalert.llm.packing import best_cuts, pack_documents, without_padding


def least_cost(positions, costs, length):
    best = {0: 0}
    for p, c in zip(positions, costs, strict=True):
        best[p] = min(best[q] + length - (p - q) + c for q in best if p - q <= length)
    return best[positions[-1]]


def test_cuts_cost_least():
    rng = random.Random(1)
    for _ in range(200):
        positions = np.cumsum([rng.randint(1, 8) for _ in range(rng.randint(1, 40))])
        costs = np.array([rng.choice([0, 1, 3]) for _ in positions])
        cuts = best_cuts(positions, costs, 10)
        cost = dict(zip(positions.tolist(), costs.tolist(), strict=True))
        spent = sum(10 - (b - a) + cost[b] for a, b in pairwise([0, *cuts]))
        assert spent == least_cost(positions.tolist(), costs.tolist(), 10)


def test_last_lengths():
    for n in range(1, 1025):
        assert sum(without_padding(n)) == n
    assert without_padding(768) == [512, 256] and without_padding(1023) == [1023]


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 3000)
    rng = random.Random(2)
    texts = [None, "", "<|endoftext|> a", " " * 5000, "é\n\n'S don't 漢字 " * 900, "x" * 9000, "Twice. Told.", "Twice. Told."]
    texts += [" ".join(rng.choice(["one", "Two.", "three\n", "vier,"]) for _ in range(rng.randrange(900))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    rows = pack_documents(docs).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    parts, sequences = {}, {}
    for r in rows:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4"))
        parts.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        own = sorted(parts[i], key=lambda r: r.start)
        ids = [x for r in own for x in r.ids]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    used = padding = 0
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        n = sum(r.length for r in own)
        assert [r.offset for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist() and n <= 1024
        used, padding = used + n, padding + (1024 - n if n & (n - 1) else 0)
    assert padding < 0.02 * used
    assert pack_documents(docs.limit(0)).count() == 0


def test_long_runs_of_white_space():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for space in " \n\t":
        text = f"Before{space * 1_000_000}after."
        assert packing.token_ids(text, folder).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
