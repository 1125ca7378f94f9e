"""The per-run flow: every run gets its own map, clusters and lookups that obey the rules."""

from __future__ import annotations

import numpy as np

from catalog_atlas.plans import per_run
from catalog_atlas.sources import feed_pages as fp


def test_each_run_answers_on_its_own_map(spark, sf_mid, tmp_path):
    out = str(tmp_path / "runs")
    answers = per_run.recommend_per_run(spark, sf_mid, out).toPandas()
    mapped = spark.read.parquet(f"{out}/mapped_catalogs").toPandas()
    pages = spark.read.parquet(f"{sf_mid}/feed_pages.parquet")
    expected = fp.catalog_from_records(fp.ingest(pages)).toPandas()
    assert len(mapped) == len(expected)
    assert set(zip(mapped.run_id, mapped.id)) == set(zip(expected.run_id, expected.id))
    assert np.isfinite(mapped[["x", "y"]].to_numpy()).all()
    assert mapped["cluster"].between(0, 9).all()
    assert len(answers) > 0
    carried = set(zip(mapped.run_id, mapped.title))
    assert answers[answers.status != "not_found"].apply(lambda r: (r.run_id, r.input_title) in carried, axis=1).all()
    for row in answers[answers.status != "not_found"].itertuples():
        run = mapped[mapped.run_id == row.run_id]
        seed = run[run.title == row.input_title].sort_values("pos").iloc[0]
        if row.status != "found":
            continue
        hit = run[run.id == row.id].iloc[0]
        assert hit.category == "recent" and hit.title != row.input_title
        assert np.isclose(row.distance, np.hypot(hit.x - seed.x, hit.y - seed.y), atol=1e-9)
        pool = run[(run.category == "recent") & (run.title.isna() | (run.title != row.input_title))]
        assert row.distance <= np.hypot(pool.x - seed.x, pool.y - seed.y).min() + 1e-9
        assert row.cluster == hit.cluster
