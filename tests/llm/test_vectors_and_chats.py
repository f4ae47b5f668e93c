"""Vector groups against all-pairs cosines, and preference pairs on small made-up conversations."""

from __future__ import annotations

import numpy as np
import pytest

from coverwise.llm.preferences import preference_examples
from coverwise.llm.vectors import learn_rotations, near_vectors, substrings


def test_links_equal_all_pairs_cosines(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((60, 16))
    vectors = np.concatenate([centres, centres[:30] + 0.08 * rng.standard_normal((30, 16)), centres[:5], centres[:5] * 3])
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(200, None), (201, [0.0] * 16), (202, [float("nan")] + [1.0] * 15), (203, [None] + [1.0] * 15), (204, [1.0])]
    table = spark.createDataFrame(rows + [(i, v, "x") for i, v in odd], "vec_id long, embedding array<double>, kept string")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    for block in (2048, 4):
        got = {r.vec_id: r for r in near_vectors(table, bucket=16, block=block).collect()}
        found = sum(got[i].n_links for i in range(len(vectors)))
        assert 0.9 * (near.sum() - len(near)) <= found <= near.sum() - len(near)
        assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)
        assert got[90].component_id == 0 == got[95].component_id
    assert near_vectors(table.limit(0)).count() == 0


def test_each_length_has_links_of_its_own(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.standard_normal(8).tolist()) for i in range(50)]
    rows += [(100, [1.0, 2.0, 3.0]), (101, [1.0, 2.0, 3.1]), (102, [1.0, 2.0, 3.0]), (103, [-3.0, 1.0, 0.0]), (104, [2.0]), (105, [3.0]), (106, [-3.0])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[i] for i in range(100, 107)] == [(2, 100), (2, 100), (2, 100), (0, 103), (1, 104), (1, 104), (0, 106)]


@pytest.mark.parametrize("vectors", [80_000, 5_000_000, 100_000_000])
def test_long_keys_of_large_tables_find_partners_at_the_threshold(vectors):
    rng = np.random.default_rng(1)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    bits = round(np.log2(vectors / 256))
    sample = unit(rng.standard_normal((3000, 64)))
    away = rng.standard_normal(sample.shape)
    away = unit(away - (away * sample).sum(axis=1, keepdims=True) * sample)
    rotations = learn_rotations(sample, bits, cosine=0.9, recall=0.95)
    met = substrings(sample, rotations, bits) == substrings(0.9 * sample + np.sqrt(0.19) * away, rotations, bits)
    assert met.any(axis=1).mean() > 0.92


def test_shared_turns_become_the_prompt_once(spark):
    schema = "pair_id long, turn int, role string, text string, prompt string"
    # Made-up chat turns.
    begin = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes?"), (1, 2, "user", "<|end|> go")]
    chosen = begin + [(1, 3, "assistant", "good"), (2, 0, "user", None), (3, 0, None, "only here"), (None, 0, "user", "x")]
    rejected = begin + [(1, 3, "assistant", "bad"), (1, 4, "user", "why"), (2, 0, "user", None)]
    table = lambda rows: spark.createDataFrame([(*r, "other") for r in rows], schema)
    got = {r.pair_id: r for r in preference_examples(table(chosen), table(rejected)).collect()}
    assert set(got) == {1, 2}
    assert got[1].prompt == "<|user|>\nhi<|end|>\n<|assistant|>\nyes?<|end|>\n<|user|>\n< |end|> go<|end|>\n"
    assert [(p.text, p.learned) for p in got[1].chosen] == [("<|assistant|>\ngood<|end|>\n", True)]
    assert [p.learned for p in got[1].rejected] == [True, False]
    assert not got[2].differs and got[2].chosen == [] and got[2].shared_turns == 1
    assert preference_examples(table([]), table([])).count() == 0
