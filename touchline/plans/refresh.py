"""Stored season KPIs, recomputed only for the seasons whose files changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import file_number
from touchline.operators import flatten as fl
from touchline.operators import kpis, seasons
from touchline.operators.seasons import SEASON
from touchline.plans.store import TableStore, new_version_id
from touchline.session import checkpointed
from touchline.sources.documents import landing_summary, validity_flags

RESULTS = ["shooting", "passing", "xg", "pressing"]


def latest_landing(*docs: DataFrame) -> Column:
    """The time of the latest landing in the given document tables, or NULL without any."""
    return F.lit(max((t for d in docs if (t := d.agg(F.max("landed_at")).first()[0])), default=None)).cast("timestamp")


def season_kpis(matches: DataFrame, event_docs: DataFrame) -> dict[str, DataFrame]:
    """The season results for the given matches and the events in `event_docs`, which are parsed once."""
    events, shots, passes = fl.event_columns(), fl.shot_columns(), fl.pass_columns()
    wanted = {k: events[k] for k in ("event_id", "index", "event_type", "team", "player_id", "player_name")}
    wanted |= {k: shots[k] for k in ("shot_outcome", "xg")}
    wanted |= {k: passes[k] for k in ("pass_outcome", "pass_length", "pass_through_ball", "pass_switch")}
    wanted |= {"is_shot": fl.is_shot(), "is_pass": fl.is_pass()}
    found = checkpointed(fl.current_events(event_docs, wanted, needs=("shot", "pass")))
    pressing = kpis.pressure_success(found.where(F.col("event_type").isin("Pressure", "Ball Recovery")))
    summary = kpis.match_xg_summary(matches, kpis.team_match_xg(found.where("is_shot")), carry=SEASON)
    return {
        "shooting": seasons.player_season_shooting(found.where("is_shot"), matches),
        "passing": seasons.player_season_passing(found.where("is_pass"), matches),
        "xg": seasons.team_season_xg(summary),
        "pressing": seasons.team_season_pressing(kpis.team_match_pressing(pressing), matches),
    }


def store_season_kpis(match_docs: DataFrame, event_docs: DataFrame, store: TableStore) -> None:
    """Compute and publish the season results over all the given documents."""
    version = new_version_id()
    store.stage(version, season_kpis(checkpointed(fl.flatten_matches(match_docs)), event_docs))
    store.publish(version)


def _same_season(a: DataFrame, b: DataFrame) -> Column:
    return reduce(lambda one, two: one & two, [a[c].eqNullSafe(b[f"_{c}"]) for c in SEASON])


def _renamed(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).alias(f"_{c}") for c in SEASON]).distinct()


def changed_seasons(listed: DataFrame, event_docs: DataFrame, since: Column) -> DataFrame:
    """(competition, season, changed_files) of the seasons with a match list or events file whose current landing is later than `since`.

    listed: current matches with the file_name and landed_at of their list.
    """
    landings = landing_summary(validity_flags(event_docs)).where("bad_elements = 0")
    files = landings.groupBy("file_name").agg(F.max("landed_at").alias("landed_at")).where(F.col("landed_at") > since)
    of_events = files.select("file_name", file_number(F.col("file_name"), "events").alias("match_id")).join(listed.drop("file_name"), "match_id")
    changed = listed.where(F.col("landed_at") > since).select(*SEASON, "file_name").unionByName(of_events.select(*SEASON, "file_name"))
    return changed.groupBy(*SEASON).agg(F.count_distinct("file_name").alias("changed_files"))


def refresh_changed_seasons(match_docs: DataFrame, event_docs: DataFrame, store: TableStore, since: Column) -> DataFrame:
    """Replace the stored results of seasons that changed after `since`; one row per such season with the rows it now has.

    Only these seasons' events are parsed for new results. Rows of other seasons are carried over
    as stored, except those of seasons that no match names any more. All results are
    published together, so readers see a season whole, and a run that stops changes nothing.
    """
    before = store.published_version()
    listed = checkpointed(fl.current_matches(match_docs, fl.match_columns()))
    changed = checkpointed(changed_seasons(listed, event_docs, since))
    gone = _renamed(changed)
    matches = checkpointed(listed.join(gone, _same_season(listed, gone), "left_semi"))
    ids = matches.select(F.col("match_id").alias("_match_id")).distinct()
    own = event_docs.join(ids, file_number(F.col("file_name"), "events") == F.col("_match_id"), "left_semi")
    fresh, named, version = season_kpis(matches, own), _renamed(listed), new_version_id()

    def merged(name: str) -> DataFrame:
        old = store.read(name, version=before)
        kept = old.join(gone, _same_season(old, gone), "left_anti")
        return kept.join(named, _same_season(kept, named), "left_semi").unionByName(fresh[name])

    store.stage(version, {name: merged(name) for name in RESULTS})
    store.publish(version)
    parts = [changed.select(*SEASON, "changed_files", *[F.lit(0).alias(r) for r in RESULTS])]
    parts += [store.read(name, version=version).select(*SEASON, F.lit(0).alias("changed_files"), *[F.lit(int(r == name)).alias(r) for r in RESULTS]) for name in RESULTS]
    return reduce(DataFrame.unionByName, parts).groupBy(*SEASON).agg(
        F.sum("changed_files").alias("changed_files"), *[F.sum(r).alias(f"{r}_rows") for r in RESULTS]).where("changed_files > 0")
