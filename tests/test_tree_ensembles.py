"""Tree ensembles: growth limits, shared passes and restarts, on rows made here."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridspark.ml import ensembles, search
from gridspark.ml.ensembles import BinnedRows, Preset, Shares, TreeModel, boost, boost_again, weighted_median
from gridspark.ml.trees import Growth, grow, grow_fully, leaves
from tests.test_models import FEATS, TARGET, TIME, _frame


def rows(n: int, width: int, seed: int = 2) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    bins = rng.integers(0, 64, (n, width))
    return bins, np.sin(bins[:, 0] / 9) + (bins[:, 1] > 30) * bins[:, 2] / 64 + 0.05 * rng.normal(size=n)


def best_first(bins, y, limit, least):
    """Leaves of a tree grown one best split at a time, by plain search."""
    def split(at):
        found = (1e-12, None)
        for f in range(bins.shape[1]):
            for cut in range(63):
                left = bins[at, f] <= cut
                if least <= left.sum() <= len(at) - least:
                    a, b = y[at][left], y[at][~left]
                    gain = a.sum() ** 2 / len(a) + b.sum() ** 2 / len(b) - y[at].sum() ** 2 / len(at)
                    if gain > found[0] + 1e-9:
                        found = (gain, (at[left], at[~left]))
        return found
    parts = [(np.arange(len(y)), split(np.arange(len(y))))]
    while len(parts) < limit and max(p[1][0] for p in parts) > 1e-9:
        i = max(range(len(parts)), key=lambda i: parts[i][1][0])
        parts[i:i + 1] = [(part, split(part)) for part in parts[i][1][1]]
    return {frozenset(part.tolist()) for part, _ in parts}


@pytest.mark.parametrize("limit", [2, 5, 9, 40])
def test_growth_is_best_first(limit):
    bins, y = rows(160, 3)
    tree, leaf = grow(bins, y[None], np.ones((1, len(y))), Growth(leaves=limit, min_rows=6), None)
    assert {frozenset(np.flatnonzero(leaf[0] == k).tolist()) for k in np.unique(leaf)} == best_first(bins, y, limit, 6)
    assert np.allclose(tree.value[leaf[0]], [y[leaf[0] == k].mean() for k in leaf[0]])


def test_deep_branch_needs_leaves_not_depth():
    # The target steps up at each of 40 cuts of one feature, ever less: one long branch.
    x = np.repeat(np.arange(41), 20)
    y = 0.8 ** x
    bins = np.stack([x, np.zeros_like(x)], axis=1)
    error = {}
    for name, growth in (("leaves", Growth(leaves=149, min_rows=20)), ("depth", Growth(depth=3, min_rows=20))):
        tree, leaf = grow(bins, y[None], np.ones((1, len(y))), growth, None)
        error[name] = np.abs(y - tree.value[leaf[0]]).mean()
    assert error["leaves"] < 1e-9 < error["depth"]


def test_full_growth_separates_all_rows():
    bins, y = rows(300, 6)
    weight = np.random.default_rng(1).integers(0, 3, 300).astype(float)
    tree = grow_fully(bins, y, weight)
    found = tree.value[leaves(bins, tree.feature, tree.cut, tree.left)]
    assert np.allclose(found[weight > 0], y[weight > 0])


def test_folds_side_by_side_equal_separate_fits():
    bins, y = rows(400, 5)
    weight = (np.random.default_rng(3).integers(0, 4, 400) != np.arange(4)[:, None]).astype(float)
    preset = Preset(8, 0.3, 0.6, 0.8, Growth(leaves=6, min_rows=5, l2=1.0))
    dice = np.arange(400, dtype=np.uint64)
    together = boost(bins, y, weight, dice, preset, Shares())
    for i in range(4):
        assert np.array_equal(together[i], boost(bins, y, weight[i:i + 1], dice, preset, Shares())[0])


def test_folds_of_many_rows_equal_separate_fits():
    bins, y = rows(3000, 4)
    weight = (np.random.default_rng(3).integers(0, 4, 3000) != np.arange(4)[:, None]).astype(float)
    preset = Preset(3, 0.3, growth=Growth(leaves=20, min_rows=5))
    dice = np.zeros(3000, np.uint64)
    together = boost(bins, y, weight, dice, preset, Shares())
    for i in range(4):
        assert np.array_equal(together[i], boost(bins, y, weight[i:i + 1], dice, preset, Shares())[0])


def test_equal_features_are_summed_once(monkeypatch):
    bins, y = rows(400, 5)
    widths, plain = [], ensembles.grow

    def growing(bins, *rest):
        widths.append(bins.shape[1])
        return plain(bins, *rest)

    monkeypatch.setattr(ensembles, "grow", growing)
    preset = Preset(4, 0.3, growth=Growth(leaves=6, min_rows=5))
    weight, dice = np.ones((1, 400)), np.zeros(400, np.uint64)
    found = boost(np.concatenate([bins, bins[:, ::-1]], axis=1), y, weight, dice, preset, Shares())
    assert set(widths) == {5}
    assert np.array_equal(found, boost(bins, y, weight, dice, preset, Shares()))


def test_long_fits_are_shared_by_the_slots():
    short = Preset(10, 0.1, growth=Growth(leaves=4))
    long = replace(short, trees=300, growth=Growth(leaves=200))
    groups = ensembles._grouped([short] * 7 + [long], range(6), 8, False, 1000)
    assert [(g[0].number, len(g[0].samples)) for g in groups] == [(7, 1)] * 6 + [(n, 6) for n in range(7)]


def test_adaboost_equals_a_plain_loop():
    bins, y = rows(250, 4)
    used = np.random.default_rng(5).integers(0, 3, (2, 250)) > 0
    preset = Preset(4, 0.5, growth=Growth(leaves=3, min_rows=5), rounds=5)
    dice = np.zeros(250, np.uint64)
    found = boost_again(bins, y, used.astype(float), dice, preset, Shares())
    for i in range(2):
        w = used[i] / used[i].sum()
        models, votes = [], []
        for _ in range(5):
            p = boost(bins, y, (w * used[i].sum())[None], dice, preset, Shares())[0]
            loss = np.abs(y - p) * used[i] / (np.abs(y - p) * used[i]).max()
            mean = (w * loss).sum()
            if mean >= 0.5:
                break
            beta = mean / (1 - mean)
            models.append(p)
            votes.append(np.log(1 / beta))
            w = w * beta ** (1 - loss)
            w /= w.sum()
        order = np.argsort(models, axis=0)
        heard = np.cumsum(np.array(votes)[order], axis=0)
        middle = (heard >= heard[-1] / 2).argmax(axis=0)
        assert np.allclose(found[i], [models[order[m, r]][r] for r, m in enumerate(middle)])


def test_weighted_median():
    assert weighted_median(np.array([[[1.0]], [[5.0]], [[3.0]]]), np.array([[0.2], [0.5], [0.4]])) == 3.0


def test_blocks_grow_the_trees_of_one_task(spark, monkeypatch):
    df = _frame(spark, 300)
    preset = Preset(2, 0.5, growth=Growth(leaves=4, min_rows=10))
    samples = [F.col("x3") < 4, F.lit(1)]
    whole = BinnedRows(df, FEATS, samples, TIME, TARGET).predictions([preset]).toPandas()
    monkeypatch.setattr(ensembles, "BLOCK_ROWS", 120)
    dealt = BinnedRows(df, FEATS, samples, TIME, TARGET)
    assert dealt.parts == 3
    order = ["sample", "key"]
    found = dealt.predictions([preset]).toPandas()
    assert np.allclose(found.sort_values(order)["prediction"], whole.sort_values(order)["prediction"])


def test_stored_trees_predict_like_the_fit(spark, tmp_path):
    df = _frame(spark, 200)
    for preset in (Preset(5, 0.5, growth=Growth(leaves=4)), Preset(15)):
        direct = BinnedRows(df, FEATS, [F.lit(1)], TIME, TARGET).predictions([preset]).toPandas().sort_values("key")["prediction"]
        model = TreeModel.fit(df, FEATS, preset, TIME, TARGET)
        model.save(spark, str(tmp_path / str(preset.trees)))
        again = TreeModel.load(spark, str(tmp_path / str(preset.trees)), FEATS)
        assert np.allclose(again.predict(df).toPandas().sort_values(TIME)["prediction"], direct)
        assert again.importance().sum() == pytest.approx(1)
    assert TreeModel.fit(df.limit(0), FEATS, preset, TIME, TARGET).trees == []


def test_stopped_search_goes_on(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "SLOTS_PER_JOB", 1)
    monkeypatch.setattr(search, "draw_trials", lambda n: [replace(search.M.LEAFWISE, trees=t + 1) for t in range(n)])
    monkeypatch.setattr(search.M, "LEAFWISE", replace(search.M.LEAFWISE, trees=3, growth=Growth(leaves=4)))
    df = _frame(spark, 150)
    whole = search.tune(df, FEATS, 5, str(tmp_path / "a"))
    ran = search.fold_mae

    def stopping(rows, presets):
        if len(list((tmp_path / "b").glob("*"))) == 1:
            raise RuntimeError("stopped")
        return ran(rows, presets)

    monkeypatch.setattr(search, "fold_mae", stopping)
    with pytest.raises(RuntimeError):
        search.tune(df, FEATS, 5, str(tmp_path / "b"))
    monkeypatch.setattr(search, "fold_mae", ran)
    assert search.tune(df, FEATS, 5, str(tmp_path / "b")) == whole
    assert [r["trial"] for r in whole] == list(range(6)) and sum(r["chosen"] for r in whole) == 1
