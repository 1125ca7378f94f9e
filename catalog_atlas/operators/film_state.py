"""Current state of the published films: the latest version per film and locale.

Versions arrive late, repeated and out of order. The state keeps, for every
``(id, language)``, the version with the latest ``published_at`` (ties to the
larger ``version_id``), so arrival order never matters and a late row never
replaces a newer version. The reduction is an aggregate with a map-side partial
step, so a film holding a large share of all versions is pre-reduced in every
task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_atlas.functions.cleaning import canonical_locale

STATE_KEY = ["id", "language"]
STATE_VALUES = [
    "version_id", "title", "original_title", "original_language", "overview",
    "release_date", "vote_average", "vote_count", "popularity", "genre_ids", "adult",
    "published_at",
]
STATE_COLUMNS = STATE_KEY + STATE_VALUES
# The fields the catalog and the feeds read; carrying only these shrinks scan and shuffle.
CATALOG_VALUES = ["version_id", "title", "overview", "release_date", "vote_average",
                  "vote_count", "published_at"]


def normalise_versions(versions: DataFrame, values: list[str] = STATE_VALUES) -> DataFrame:
    """Versions with a canonical locale; rows without a locale are skipped."""
    return versions.where(F.col("language").isNotNull()).select(
        "id", canonical_locale(F.col("language")).alias("language"), *values
    )


def latest_versions(versions: DataFrame, values: list[str] = STATE_VALUES) -> DataFrame:
    """Reduce normalised versions (or states) to the newest one per film and locale."""
    winner = F.max_by(
        F.struct(*[F.col(c) for c in values]),
        F.struct(F.col("published_at"), F.col("version_id")),
    )
    return versions.groupBy(*STATE_KEY).agg(winner.alias("_w")).select(*STATE_KEY, "_w.*")


def current_state(versions: DataFrame, values: list[str] = STATE_VALUES) -> DataFrame:
    """State built from raw ``film_versions`` rows, carrying the ``values`` columns."""
    return latest_versions(normalise_versions(versions, values), values)


def merge_state(state: DataFrame | None, versions: DataFrame) -> DataFrame:
    """Upsert raw versions into an existing state; merging the same input twice is a no-op."""
    incoming = normalise_versions(versions)
    if state is not None:
        incoming = incoming.unionByName(state.select(*STATE_COLUMNS))
    return latest_versions(incoming)
