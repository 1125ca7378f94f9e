"""The scheduled refresh: answers obey the lookup rules on the map it learned."""

from __future__ import annotations

import glob
import os

import numpy as np
import pandas as pd

from catalog_atlas.plans import lookup_queries as lq
from catalog_atlas.plans import refresh


def test_refresh_answers_follow_the_map(spark, sf_mid, tmp_path):
    out = str(tmp_path / "nightly")
    answers = refresh.nightly_refresh(spark, sf_mid, out).toPandas()
    again = refresh.nightly_refresh(spark, sf_mid, out).toPandas()
    assert len(again) == len(answers)
    mapped_path = glob.glob(os.path.join(out, "run=*", "map", "mapped_catalog"))[0]
    mapped = spark.read.parquet(mapped_path).toPandas()
    assert np.isfinite(mapped[["x", "y"]].to_numpy()).all()
    assert mapped["cluster"].between(0, 9).all()
    stand_in = lq.closest_recent_job(spark, sf_mid).toPandas().set_index("request_id")
    merged = answers.set_index("request_id").join(stand_in[["status"]], rsuffix="_stand_in")
    assert (merged["status"] == merged["status_stand_in"]).all()
    by_id = mapped.set_index("id")
    first_seed = mapped.sort_values("pos").drop_duplicates("title").set_index("title")
    recent = mapped[mapped["category"] == "recent"]
    for row in answers[answers["status"] == "found"].itertuples():
        seed = first_seed.loc[row.input_title]
        hit = by_id.loc[row.id]
        assert hit["category"] == "recent" and hit["title"] != row.input_title
        assert np.isclose(row.distance, np.hypot(hit.x - seed.x, hit.y - seed.y), atol=1e-9)
        assert row.cluster == hit["cluster"]
        eligible = recent[recent["title"].isna() | (recent["title"] != row.input_title)]
        best = np.hypot(eligible.x - seed.x, eligible.y - seed.y).min()
        assert row.distance <= best + 1e-9
    assert isinstance(answers, pd.DataFrame)
