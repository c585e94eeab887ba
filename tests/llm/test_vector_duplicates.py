"""Near-duplicate vectors against all pairs."""

import numpy as np

from lakeshore.llm import vector_duplicates
from lakeshore.llm.vector_duplicates import embedding_groups, vector_groups


def brute_force(rows):
    ids = [i for i, _ in rows]
    good = [v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v in rows]
    unit = np.array([np.array(v, float) / np.linalg.norm(v) if ok else np.full(len(next(v for (_, v), g in zip(rows, good) if g)), np.nan) for (_, v), ok in zip(rows, good)])
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    label = np.array(ids)
    while True:
        lower = np.array([min([label[k], *label[linked[k]]]) for k in range(len(ids))])
        if (lower == label).all():
            return {i: (int(n), int(c), i == c) for i, n, c in zip(ids, linked.sum(1), label)}
        label = lower


def found(df):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in df.collect()}


def test_matches_all_pairs(spark):
    draw = np.random.default_rng(2)
    rows = []
    for _ in range(60):
        center = draw.normal(size=24)
        for _ in range(int(draw.choice([1, 2, 9]))):
            rows.append((len(rows) * 31 % 997, [float(x) for x in center + draw.normal(size=24) * draw.choice([0, 0.05, 0.15])]))
    rows += [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (2004, [])]
    rows += [(2005, rows[0][1]), (2006, [x * 1e300 for x in rows[0][1]]), (2007, [float("inf")] * 24)]
    df = spark.createDataFrame([(*r, 1, None) for r in rows], "vec_id long, embedding array<double>, label int, node string")
    assert found(vector_groups(df, recall=0.9999, slab=40)) == brute_force([r if r[0] != 2006 else (2006, rows[0][1]) for r in rows])
    assert found(vector_groups(df.limit(0))) == {} and found(vector_groups(df.where("vec_id = 2000"))) == {2000: (0, 2000, True)}


def test_embeddings(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert found(embedding_groups(spark, folder)) == brute_force(rows)


def test_no_task_loads_more_than_two_slabs(spark, monkeypatch, tmp_path):
    draw = np.random.default_rng(3)
    centers = draw.normal(size=(150, 64))
    rows = [(k, [float(x) for x in centers[k % 150] + draw.normal(size=64) * 0.1]) for k in range(600)]
    rows += [(k, [x * k for x in rows[0][1]]) for k in range(600, 800)]
    compare = vector_duplicates.collision_links

    def watched(node, *rest):
        (tmp_path / f"{len(node)}-{node[0]}-{node[-1]}").touch()
        return compare(node, *rest)

    monkeypatch.setattr(vector_duplicates, "collision_links", watched)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert found(vector_groups(df, slab=50)) == brute_force(rows)
    sizes = [int(f.name.split("-")[0]) for f in tmp_path.iterdir()]
    assert len(sizes) > 16 and max(sizes) <= 2 * 1.3 * 50


def test_recall_at_the_limit_and_nothing_below_it(spark):
    """Pairs at a cosine of 0.9501 are the hardest to find; those at 0.9499 must stay apart."""
    draw = np.random.default_rng(4)
    rows = []
    for k in range(3000):
        center, side = draw.normal(size=(2, 64))
        center /= np.linalg.norm(center)
        side -= (side @ center) * center
        cosine = 0.9501 if k % 2 else 0.9499
        near = cosine * center + (1 - cosine**2) ** 0.5 * side / np.linalg.norm(side)
        rows += [(2 * k, center.tolist()), (2 * k + 1, near.tolist())]
    links = {k: n for k, (n, _, _) in found(vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), slab=300)).items()}
    assert not any(links[k] for k in range(6000) if k // 2 % 2 == 0)
    recall = sum(links[k] for k in range(6000) if k // 2 % 2) / 3000
    assert 0.98 <= recall <= 1
